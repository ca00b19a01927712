import pytest

#: Columns that documents may carry along, named like ones the operators use inside.
EXTRA = {"row": "r", "doc": 7, "drop": "x", "low": 1, "start": 2, "n_words": 3, "tokens": "t", "bits": 4, "a": 5, "b": 6}


@pytest.fixture()
def docs(spark):
    """Builds documents (doc_id, text) from pairs, with extra columns of clashing names."""

    def build(pairs, **more):
        extra = EXTRA | more
        kinds = ", ".join(f"`{name}` {'string' if isinstance(value, str) else 'bigint'}" for name, value in extra.items())
        rows = [(*pair, *extra.values()) for pair in pairs]
        return spark.createDataFrame(rows, f"doc_id bigint, text string, {kinds}")

    return build
