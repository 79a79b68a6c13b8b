import pytest
from pyspark.sql import types as T

#: Made-up documents with what real ones bring along: nothing, white space, repeats, long texts, mixed scripts and signs.
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a jug of liquid and count the stars above"
ODD_TEXTS = [
    None, "", " \t\n ", "\n\n", "one", "two words", PROSE, PROSE, PROSE.upper(), PROSE + " again", PROSE.replace("lazy", "tired"),
    "\n".join([PROSE, "All rights reserved.", "", "  all RIGHTS reserved. "]), "日本語の文章 mit Umlauten ÄÖÜ und 😀 " * 8,
    " ".join(f"w{i % 97}" for i in range(20_000)), "It's o'clock, they'll say: 'tis 1,024.50 €!\r\n\tEnd\x0b\x0c", "same words " * 60,
] + [f"page {i}\nAll rights reserved.\n{PROSE[i:]}" for i in range(12)]


@pytest.fixture(scope="session")
def odd_docs():
    """(doc_id, text) with repeated rows, a repeated id and a null id."""
    rows = list(enumerate(ODD_TEXTS, 10))
    return [*rows, rows[6], rows[6], (11, PROSE + " under an id that is taken"), (None, PROSE)]


@pytest.fixture(scope="session")
def odd_frame(spark, odd_docs):
    """The documents with further columns, some named like those that operators add."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("n_lines", T.StringType()), T.StructField("batch", T.StringType()),
                           T.StructField("benchmark_matches", T.IntegerType())])
    return spark.createDataFrame([(d, t, None if i % 5 == 0 else "en", "web", "x", None, i) for i, (d, t) in enumerate(odd_docs)], schema)
