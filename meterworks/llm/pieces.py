"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

A segmentation is drawn from the lattice of all pieces that match the text, by forward filtering and
backward sampling. Pieces never cross word boundaries, so filtering runs once per distinct word in
a batch, and only sampling runs for every occurrence.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import (
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_positions,
    iter_text_slices,
    to_utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
# Use larger slices than usual so that more repeated words are deduplicated.
_SLICE_BYTES = 1 << 20
# Log weight of a byte piece, low enough that byte fallback is used only where no other piece matches.
_BYTE_FALLBACK_WEIGHT = -200.0


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece. Control and byte pieces have a NaN log probability."""

    surfaces: list[bytes]
    log_chances: np.ndarray
    byte_ids: np.ndarray

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table by state and byte (0 if none), and the piece id ending at each state (-1 if none)."""
        states = {b"": 0} | {bytes([byte]): byte + 1 for byte in range(256)}
        surface_to_id = {
            self.surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~np.isnan(self.log_chances))
        }
        for surface in surface_to_id:
            for length in range(2, len(surface) + 1):
                states.setdefault(surface[:length], len(states))
        transitions = np.zeros(len(states) * 256, np.min_scalar_type(len(states)))
        transitions[
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
        ] = np.arange(1, len(states))
        terminal_ids = np.full(len(states), -1, np.int32)
        terminal_ids[1:257] = self.byte_ids
        terminal_ids[[states[surface] for surface in surface_to_id]] = list(
            surface_to_id.values()
        )
        return transitions, terminal_ids

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each piece as an Arrow array."""
        return pa.array(self.surfaces, pa.binary())

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the leading space added during encoding."""
        offsets = lengths_to_offsets(
            pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            list_array(self.spellings.take(piece_ids.flatten()), offsets), b""
        )
        texts = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )
        return pc.if_else(piece_ids.is_valid(), texts, None)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram models store log probabilities. BPE models store ranks, which are converted using Zipf's law.
    The file is read only on the driver.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = list(range(len(model)))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_ids)):
        raise ValueError(
            "Only a model with byte fallback can encode every text without loss."
        )
    is_special = np.any(
        [
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
            model.is_byte(ids),
        ],
        axis=0,
    )
    surfaces = [
        piece.replace(_SPACE_MARKER, " ").encode()
        for piece in np.where(is_special, "", model.id_to_piece(ids))
    ]
    if any(b" " in surface.lstrip(b" ") for surface in surfaces):
        raise ValueError("Pieces that span several words are not supported.")
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.minimum(-scores, len(ids)))
        scores = np.log(zipf_weights / zipf_weights[~is_special].sum())
    return Vocabulary(
        surfaces, np.where(is_special, np.nan, scores), np.array(byte_ids)
    )


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a set of words. Node ``i`` is at byte offset ``i``, and node 0 starts every word.

    A node's incoming edges start at ``first_edge``, longest piece first. ``chance`` is the conditional
    probability of an edge, given that the path passes through its end node.
    """

    first_edge: np.ndarray
    origin: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


def _filter_forwards(
    codes: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> _Lattice:
    """Build the lattice of matching pieces and sum the path weights into each node, vectorised across words."""
    transitions, terminal_ids = vocabulary.trie
    depth = offsets_to_positions(offsets)
    continues_word = np.append(depth > 0, False)
    matches = []
    ends = np.arange(len(codes))
    states = np.zeros(len(codes), np.intp)
    while len(ends):
        states = transitions.take(states * 256 + codes.take(ends)).astype(np.intp)
        ends = ends + 1
        piece_ids = terminal_ids.take(states)
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (
                ends[matched],
                piece_ids[matched],
                np.full(len(matched), len(matches) + 1, np.int16),
            )
        )
        active = np.flatnonzero((states > 0) & continues_word.take(ends))
        states, ends = states[active], ends[active]
    end, piece, length = map(np.concatenate, zip(*matches))
    order = np.argsort(
        (depth[end - 1] * len(codes) + end) * (len(matches) + 1) - length
    )
    end = end[order]
    piece = piece[order]
    length = length[order]

    origin = np.where(continues_word[end - length], end - length, 0)
    log_weights = np.nan_to_num(
        alpha * vocabulary.log_chances, nan=_BYTE_FALLBACK_WEIGHT
    )[piece]
    edge_offsets = np.flatnonzero(np.diff(end, prepend=0, append=0))
    nodes = end[edge_offsets[:-1]]
    forward = np.zeros(len(codes) + 1)
    for low, high in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
        edges = slice(edge_offsets[low], edge_offsets[high])
        log_weights[edges] += forward[origin[edges]]
        forward[nodes[low:high]] = np.logaddexp.reduceat(
            log_weights[edges], edge_offsets[low:high] - edge_offsets[low]
        )
    edge_probs = np.exp(log_weights - forward[end])
    # The last edge into each node absorbs any probability mass lost to rounding.
    edge_probs[edge_offsets[1:] - 1] = np.inf
    first_edge = np.zeros(len(codes) + 1, np.intp)
    first_edge[nodes] = edge_offsets[:-1]
    return _Lattice(first_edge, origin, piece, length, edge_probs)


def _sample_backwards(
    lattice: _Lattice, nodes: np.ndarray, ends: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the sampled piece id ending at each byte offset, or -1, for words ending at ``ends`` and lattice ``nodes``.

    Each random draw is a hash of the seed and position, so it is independent of other rows.
    """
    sampled_ids = np.full(ends[-1] + 1, -1, np.int32)
    while len(nodes):
        edges = lattice.first_edge.take(nodes)
        residual = (
            splitmix64(seeds + ends) >> np.uint64(11)
        ) * 2.0**-53 - lattice.chance.take(edges)
        pending = np.flatnonzero(residual >= 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= lattice.chance.take(edges[pending])
            pending = pending[residual[pending] >= 0]
        sampled_ids[ends] = lattice.piece.take(edges)
        nodes = lattice.origin.take(edges)
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        seeds = seeds[active]
        ends = (ends - lattice.length.take(edges))[active]
    return sampled_ids


def _encode(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> pa.Array:
    parts = [b" " + text if text else text for text in to_utf8_bytes(texts)]
    joined = b"".join(parts)
    offsets = lengths_to_offsets([len(part) for part in parts])
    if not joined:
        return list_array(np.zeros(0, np.int32), offsets)
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    starts_word = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
    starts_word[offsets] = True
    word_offsets = np.flatnonzero(starts_word)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, *map(pa.py_buffer, (word_offsets, joined))],
    )
    words = words.dictionary_encode()
    dictionary_offsets = lengths_to_offsets(
        pc.binary_length(words.dictionary).to_numpy()
    )
    codes = np.frombuffer(
        words.dictionary.buffers()[2], np.uint8, dictionary_offsets[-1]
    )

    lattice = _filter_forwards(codes, dictionary_offsets, vocabulary, alpha)
    word_seeds = np.repeat(
        seeds - offsets[:-1], np.diff(np.searchsorted(word_offsets, offsets))
    )
    sampled_ids = _sample_backwards(
        lattice,
        dictionary_offsets[1:][words.indices.to_numpy()],
        word_offsets[1:],
        word_seeds,
    )
    ends = np.flatnonzero(sampled_ids >= 0)
    return list_array(sampled_ids[ends], np.searchsorted(ends, offsets, side="right"))


def sample_pieces(
    vocabulary: Vocabulary,
    text: Column | str = "text",
    key: Column | str = "doc_id",
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Return a struct of the full text's sampled ``piece_ids`` and a ``lossless`` flag from a round-trip check.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly
    and 5 nearly always gives the most likely one. The result depends only on the text, ``key`` and ``seed``,
    so task retries and duplicate rows give the same pieces. Use a different seed for each epoch. A null
    key is treated like any other key.

    The text is not normalised. Out-of-vocabulary characters, literal SentencePiece space markers and
    invalid UTF-8 fall back to byte pieces. Empty text gives no pieces, and null text gives null ``piece_ids``.
    """
    if not 0 <= alpha <= 10:
        raise ValueError("alpha must be between 0 and 10.")

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def sample_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_texts, seeds in batches:
            for rows in iter_text_slices(batch_texts, _SLICE_BYTES):
                texts = batch_texts[rows]
                ids = pc.if_else(
                    texts.is_valid(),
                    _encode(texts, seeds[rows].to_numpy(), vocabulary, alpha),
                    None,
                )
                lossless = pc.equal(
                    vocabulary.decode(ids), texts.cast(pa.binary())
                ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["piece_ids", "lossless"]
                )

    return sample_udf(text, F.xxhash64(F.lit(seed), key))


def decode_pieces(
    vocabulary: Vocabulary, piece_ids: Column | str = "piece_ids"
) -> Column:
    """Decode piece ids to text, skipping control pieces. A null list or id gives null, and an unknown id raises."""

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_udf(piece_ids).cast("string")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_pieces`` and the fields of :func:`sample_pieces` for each row, without a shuffle.

    Null text counts as 0 pieces. Empty input gives empty output, and only ``doc_id`` and ``text`` are read.
    """
    encoded = docs.select(
        "doc_id", sample_pieces(vocabulary, alpha=alpha, seed=seed).alias("sample")
    )
    return encoded.select(
        "doc_id",
        F.expr("bigint(nvl(array_size(sample.piece_ids), 0)) AS n_pieces"),
        "sample.*",
    )
