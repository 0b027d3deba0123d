"""Small synthetic test corpora. All texts, languages and toxic words are fictional."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pa li ko".split(),
    "bb": "sch ung ber tz ein üb ach ver ölf ck".split(),
    "cc": "жи ло вы пра ст но ка ще ду ря".split(),
}
TOXIC_WORDS = ["grobnik", "vexwit", "dunglet"]
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 345 !?", "x", "é😀 ▁\x00", "a" * 3_000]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "size shard slot score label count token node owner digest rate copies row rest fingerprint a.b".split()
DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def generate_text(seed, n_words=60, lang="aa"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    return [
        " ".join(word.upper() + "!!" for word in words),
        "### ".join(words),
        " ".join(words[:2] * 30),
    ][seed % 3]


def create_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples, adding dummy ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_TYPES, row)) for row in rows], pa.schema(DOCUMENT_TYPES)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array(["unrelated"] * len(rows), pa.string())
        )
    return table


def documents(spark, rows):
    return spark.createDataFrame(create_documents_table(rows)).coalesce(2)


def write_corpus(data_dir, rows, quality_by_id):
    """Write documents and their quality labels as Parquet and return the directory path."""
    pq.write_table(create_documents_table(rows), data_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(list(quality_by_id), pa.int64()),
        "quality": pa.array(list(quality_by_id.values()), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)
