"""Sampled SentencePiece segmentations of texts, and their exact decoding.

A text can be cut into vocabulary pieces in many ways.  Each way has a
probability, the product of its pieces' probabilities; the sampler sums these
over the lattice of all cuts from the left (forward filtering) and then draws
one cut from the right (backward sampling).  The draws depend only on the row's
key, so a row gets the same pieces in every run, on any executor.

No piece has a space after another character, so the lattice falls apart at
spaces: forward sums are worked out once per distinct stretch of a chunk, and
all its occurrences are drawn side by side.  Characters outside the vocabulary
become byte pieces, which makes decoding lossless.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podiumkit.llm import textops
from podiumkit.llm.tables import documents

MAX_PIECE = 16
# Text whose lattices are in memory at once; they take some 200 bytes for each of its bytes.
LATTICE_BYTES = 1 << 19
_SLOT_BITS = 21
_NONE = -2
# Bounds that keep sums of products of weights finite and above zero.
_LEAST_LOG, _MOST = -640.0, 1e280
_SPACE = "▁"

Spans = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Vocabulary:
    """Pieces by fingerprint with their probabilities, byte pieces, and the bytes of every id.

    ``slots`` leads from the top bits of a fingerprint to the first piece that has them, to -1 if only
    the beginning of a piece has, or to -2.  At most ``crowd`` pieces have the same top bits.
    """

    keys: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    crowd: int
    byte_ids: np.ndarray
    byte_log: float
    data: np.ndarray
    bounds: np.ndarray


def _fingerprints(texts: list[str]) -> np.ndarray:
    chunk = next(textops.chunks(pa.array(texts, pa.string()), 1 << 40))
    return textops.span_hashes(textops._EXACT[chunk.data], chunk.bounds[:-1], chunk.bounds[1:])


def read_vocabulary(model_file: str, temperature: float = 1.0) -> Vocabulary:
    """Reads a SentencePiece model with byte fallback; a higher ``temperature`` evens out the sampling.

    A merge-based model stores ranks, not probabilities; a piece's probability
    is taken as inversely proportional to its rank.  Pieces of more than 16
    characters are never produced.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain, byte_ids, content = [], np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            content.append(bytes([int(piece[3:5], 16)]))
            byte_ids[content[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i):
            content.append(b"")
        else:
            text = piece.replace(_SPACE, " ")
            content.append(text.encode())
            if len(text) <= MAX_PIECE and " " not in text.lstrip(" "):
                plain.append((i, -model.get_score(i)))
    ids = np.array([i for i, _ in plain], np.int32)
    rank = np.argsort(np.argsort([r for _, r in plain], kind="stable"), kind="stable")
    logs = -np.log(rank + 10.0)
    logs -= np.log(np.exp(logs).sum())
    pieces = [content[i].decode() for i in ids]
    keys = _fingerprints(pieces)
    order = np.argsort(keys)
    slots = np.full(1 << _SLOT_BITS, _NONE, np.int32)
    slots[_fingerprints(sorted({p[:n] for p in pieces for n in range(1, len(p))})) >> np.uint64(64 - _SLOT_BITS)] = -1
    top, at, crowd = np.unique(keys[order] >> np.uint64(64 - _SLOT_BITS), return_index=True, return_counts=True)
    slots[top] = at
    return Vocabulary(
        keys[order], ids[order], np.exp(np.maximum(logs[order] / temperature, _LEAST_LOG)), slots, int(crowd.max()), byte_ids, (logs.min() - 5) / temperature,
        np.frombuffer(b"".join(content), np.uint8), np.cumsum([0, *map(len, content)]),
    )


def _stretches(chunk: textops.Chunk, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first character, text) of the stretches between which no piece lies: before a space or around a line break."""
    lead = chunk.data[first]
    text = np.searchsorted(chunk.bounds, first, "right") - 1
    new = np.ones(len(first), bool)
    new[1:] = (
        ((lead[1:] == 0x20) & (lead[:-1] != 0x20)) | (lead[1:] == 0x0A) | (lead[:-1] == 0x0A) | (text[1:] != text[:-1])
    )
    starts = np.flatnonzero(new)
    return starts, text[starts]


def _pieces_at(
    words: Vocabulary, spans: Spans, edge: np.ndarray, low: np.ndarray, room: np.ndarray, node: Callable[[np.ndarray, int], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ids), by length, of the pieces that end at each node; id -1 is one character as bytes.

    ``low`` are the characters where pieces may start, ``room`` how far each is from the end of its
    stretch, and ``node(which, n)`` the nodes that lie n characters after some of them.
    """
    weights, ids = np.zeros((MAX_PIECE, size)), np.full((size, MAX_PIECE), -1, np.int32)
    which = np.arange(len(low))
    weights[0, node(which, 1)] = np.exp(np.maximum(words.byte_log * (edge[low + 1] - edge[low]), _LEAST_LOG))
    for n in range(1, MAX_PIECE + 1):
        keys = spans(edge[low[which]], edge[low[which] + n])
        slot = words.slots[keys >> np.uint64(64 - _SLOT_BITS)]
        found, at = np.flatnonzero(slot >= 0), slot[slot >= 0]
        for _ in range(words.crowd):
            same = words.keys[at] == keys[found]
            end = node(which[found[same]], n)
            weights[n - 1, end] = words.weights[at[same]]
            ids[end, n - 1] = words.ids[at[same]]
            found, at = found[~same], np.minimum(at[~same] + 1, len(words.keys) - 1)
        which = which[(slot != _NONE) & (room[which] > n)]
    return weights, ids


def _last_lengths(weights: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Forward filtering: the cumulative chances of the last piece's length at each node.

    ``level[t]:level[t + 1]`` are the nodes t characters into their stretches, longest stretches first.
    The sums of the last 16 levels are kept relative to the latest one, so long stretches don't underflow.
    """
    share = np.ones((weights.shape[1], MAX_PIECE), np.float32)
    sums = np.zeros((MAX_PIECE, level[1]))
    sums[0] = 1
    for t in range(1, len(level) - 1):
        here = slice(level[t], level[t + 1])
        sums = sums[:, : level[t + 1] - level[t]]
        ways = np.cumsum(sums * weights[:, here], axis=0)
        share[here] = (ways / ways[-1]).T
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.ones_like(sums[:1]), np.minimum(sums[:-1] / ways[-1], _MOST)])
    return share


def sample(words: Vocabulary, chunk: textops.Chunk, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds): one sampled segmentation of each text, drawn with its seed."""
    texts = len(chunk.bounds) - 1
    first = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    if not len(first):
        return np.empty(0, np.int32), np.zeros(texts + 1, np.int64)
    edge = np.append(first, len(chunk.data))
    starts, text = _stretches(chunk, first)
    length = np.diff(starts, append=len(first))
    spans = textops.span_hasher(textops._EXACT[chunk.data])
    _, at, kind = np.unique(spans(edge[starts], edge[starts + length]), return_index=True, return_inverse=True)
    # Distinct stretches, longest first; those of t characters or more have a node on level t.
    at, rank = at[longest := np.argsort(-length[at], kind="stable")], np.argsort(longest)[kind]
    reach = np.searchsorted(-length[at], -np.arange(length.max() + 1), "right")
    level = np.concatenate([[0], np.cumsum(reach)])
    owner = np.repeat(np.arange(len(at)), length[at])
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length[at]) - length[at], length[at])
    weights, ids = _pieces_at(
        words, spans, edge, starts[at][owner] + place, length[at][owner] - place,
        lambda which, n: level[place[which] + n] + owner[which], int(level[-1]),
    )
    share = _last_lengths(weights, level)
    order = np.arange(len(starts)) - np.searchsorted(text, text)
    seed = textops.mix(seeds[text] + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    left, which, drawn = length, np.arange(len(starts)), []
    while len(which):
        seed = textops.mix(seed + np.uint64(1))
        chance = (seed >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        node = level[left] + rank[which]
        step = np.minimum((share[node] <= chance[:, None]).sum(axis=1), MAX_PIECE - 1)
        piece = ids[node, step]
        left = left - step - 1
        where = starts[which] + left
        drawn.append((which, piece, where, np.where(piece < 0, edge[where + 1] - edge[where], 1)))
        which, left, seed = which[left > 0], left[left > 0], seed[left > 0]
    counts = np.zeros(len(starts), np.int64)
    for which, _, _, width in drawn:
        counts[which] += width
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out, end = np.empty(bounds[-1], np.int32), bounds[1:].copy()
    for which, piece, where, width in drawn:
        end[which] -= width
        known = piece >= 0
        out[end[which[known]]] = piece[known]
        which, where, width = which[~known], where[~known], width[~known]
        for k in range(4 if len(which) else 0):
            wide = width > k
            out[end[which[wide]] + k] = words.byte_ids[chunk.data[edge[where[wide]] + k]]
    return out, bounds[np.searchsorted(text, np.arange(texts + 1))]


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", temperature: float = 1.0) -> DataFrame:
    """``docs`` with ``pieces``, the ids of a sampled segmentation of ``text`` seeded by ``key``.

    NULL texts give NULL and empty ones an empty list.  Rows with equal key and
    text get equal pieces; a NULL key is a key like any other.  A column of
    ``docs`` named ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file, temperature))
    names = [*docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["_seed"].to_numpy().view(np.uint64)
            for chunk in textops.chunks(batch["_text"], LATTICE_BYTES):
                ids, bounds = sample(shared.value, chunk, seeds[chunk.rows])
                none = batch["_text"][chunk.rows].is_null().to_numpy(zero_copy_only=False)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=pa.array(none))
                yield pa.RecordBatch.from_arrays([*(batch[n][chunk.rows] for n in names), lists], names=[*names, "pieces"])

    shape = T.StructType([*docs.schema, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return docs.select("*", F.col("text").cast("string").alias("_text"), F.xxhash64(key).alias("_seed")).mapInArrow(run, shape)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``pieces`` stand for; NULL stays NULL.

    An earlier column of that name is replaced.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    names = [*encoded.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = shared.value
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                lists = part["pieces"]
                ids = lists.flatten().to_numpy()
                width = np.diff(words.bounds)[ids]
                ends = np.concatenate([[0], np.cumsum(width)])
                data = words.data[np.arange(ends[-1]) + np.repeat(words.bounds[ids] - ends[:-1], width)]
                counts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
                none = np.packbits(lists.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
                texts = pa.Array.from_buffers(
                    pa.string(), len(lists), [pa.py_buffer(none.tobytes()), pa.py_buffer(ends[counts].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def documents_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a data folder as sampled pieces, with whether they decode to its exact text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), model_file)
    exact = F.col("decoded").eqNullSafe(F.col("text"))
    return decode(encoded, model_file).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), exact.alias("lossless"))
