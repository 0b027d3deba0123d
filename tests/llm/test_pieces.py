"""Test sampled subword segmentations against exhaustive enumeration and the SentencePiece library."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from meterworks.llm import pieces
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x00▁é😀梦𒀀",
        "  ",
        "<s>",
        "<0x41>",
        "<unk>",
        "the",
        "ing",
        "\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        generate_text(1, 200_000),
        *(generate_text(2, 50, lang) for lang in SYLLABLES),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    encoded_df = pieces.encode_documents(
        documents(spark, list(enumerate(texts))), vocabulary
    )
    actual = sorted(
        collect_rows(
            encoded_df.withColumn("text", pieces.decode_pieces(vocabulary)),
            ordered=True,
        )
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{pieces.DEFAULT_MODEL}"
    )
    for text, (_, n_pieces, ids, lossless, decoded) in zip(texts, actual, strict=True):
        assert lossless and decoded == text and n_pieces == len(ids or [])
        assert ids is None if text is None else reference_tokenizer.decode(ids) == text


def test_round_trip_preserves_invalid_utf8_bytes(spark, vocabulary):
    # The text is deliberately malformed UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"ab\xff\xc3 c").cast("string").alias("text")
    )
    decoded_df = pieces.encode_documents(docs, vocabulary).select(
        pieces.decode_pieces(vocabulary).cast("binary")
    )
    assert_rows_equal(decoded_df, [(b"ab\xff\xc3 c",)])


def test_sampled_segmentations_match_expected_distribution(spark, vocabulary):
    piece_to_id = {
        vocabulary.surfaces[piece_id]: int(piece_id)
        for piece_id in np.flatnonzero(~np.isnan(vocabulary.log_chances))
    }

    def list_segmentations(text):
        prefixes = (
            text[:length]
            for length in range(1, len(text) + 1)
            if text[:length] in piece_to_id
        )
        return (
            [
                (piece_to_id[prefix], *rest)
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    segmentations = list_segmentations(" an été".encode())
    weights = {
        ids: np.exp(0.1 * vocabulary.log_chances[list(ids)].sum())
        for ids in segmentations
    }
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(20_000), "text": ["an été"] * 20_000})
    )
    sample_counts = Counter(
        tuple(ids)
        for _, _, ids, _ in collect_rows(
            pieces.encode_documents(docs, vocabulary, 0.1), True
        )
    )
    assert sample_counts.keys() == weights.keys()
    for ids, weight in weights.items():
        assert sample_counts[ids] / 20_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    def sample_encodings(rows, seed=0):
        encoded_df = pieces.encode_documents(
            documents(spark, rows), vocabulary, seed=seed
        )
        return {(doc_id, tuple(ids)) for doc_id, _, ids, _ in collect_rows(encoded_df)}

    rows = [(doc_id, generate_text(1, 200)) for doc_id in (1, 2, None)]
    baseline = sample_encodings(rows)
    assert len({ids for _, ids in baseline}) == 3 and not baseline & sample_encodings(
        rows, seed=1
    )
    assert (
        sample_encodings([(9, generate_text(2)), *rows[::-1], *rows])
        - sample_encodings([(9, generate_text(2))])
        == baseline
        and sample_encodings([]) == set()
    )
