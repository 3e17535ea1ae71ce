import os

import pytest

TEXT = "It was a bright cold day in April, and the clocks were striking thirteen."


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made-up documents: blank, missing, repeated, long and multilingual texts, with columns of clashing names."""
    long = " ".join(f"word{i % 997} and{i % 31}" for i in range(30_000))
    rows = [(5, TEXT), (5, TEXT), (5, TEXT + " More."), (None, "a b c"), (None, None), (1, None), (2, ""), (3, " \n\t "), (9, long),
            (10, "x" * 5_000), (11, "漢字 𝔘nicode é  ﬁ\x1c end  two"), (12, "<|endoftext|> A  b\n\n  c"), (13, "Same words here"),
            (14, "same  WORDS\nhere"), (-4, "z")]
    return spark.createDataFrame([(i, t, "en", None, 1, b"", 2, "s", 0) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, ids binary, "
                                 "length int, spans string, bits int")


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)


@pytest.fixture(scope="session")
def odd_dir_llm(spark, odd_rows, no_rows, tmp_path_factory):
    """Two folders with a documents table: the odd rows, and none."""
    root = tmp_path_factory.mktemp("documents")
    for name, rows in (("odd", odd_rows), ("empty", no_rows)):
        rows.write.parquet(str(root / name / "documents.parquet"))
        spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(root / name / "pages.parquet"))
    return root


@pytest.fixture(scope="session")
def folders(odd_dir_llm, odd_dir, sf_dir):
    return {"rows": str(odd_dir_llm / "odd"), "empty": str(odd_dir_llm / "empty"), "odd": odd_dir,
            "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")}


@pytest.fixture(params=["rows", "empty", "odd", "small"])
def tables(request, folders):
    return folders[request.param]
