"""Encoding texts into pieces of a SentencePiece vocabulary, and back.

A text is cut into the pieces with the highest sum of log scores (the Viterbi
path of a unigram model).  Pieces are looked up in a double-array trie over
UTF-8 bytes.  Spaces are part of the pieces, written as a marker; characters
that no piece covers fall back to byte pieces, so decoding returns every text
exactly.

No piece runs on from a word into the next, so each distinct word of a batch is
cut once, and all words of a batch take each step together.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents

MARKER = "▁"
WORD = re.compile(r" *[^ ]+| +$")
#: How much worse than the worst piece a character without a piece is.
PENALTY = 10.0
#: Bytes of texts that are encoded together.
BATCH_BYTES = 1 << 20
#: Bytes of distinct words that are cut together; bounds the memory of their lattice.
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Double-array trie of the pieces, their log scores and what each decodes to."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # of every state: the piece that ends there, or -1
    score: np.ndarray
    byte_piece: np.ndarray
    surface: tuple[bytes, ...]


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and the piece of every state.

    The state after byte b of state s is base[s] + b, if its check is s.
    """
    children, ends = [{}], [-1]
    for text, number in pieces.items():
        at = 0
        for byte in text:
            if byte not in children[at]:
                children[at][byte] = len(children)
                children.append({})
                ends.append(-1)
            at = children[at][byte]
        ends[at] = number
    size = 257 + 256 * sum(len(x) > 1 for x in children) + len(children)
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0], free, frontier, todo = 1, 1, 1, [(0, 0)]
    while todo:
        node, state = todo.pop()
        piece[state] = ends[node]
        keys = sorted(children[node])
        if not keys:
            continue
        if len(keys) == 1:
            # Single branches fill the gaps that the others leave.
            while used[free] or free <= keys[0]:
                free += 1
            start = free - keys[0]
        else:
            start = frontier
            while any(used[start + k] for k in keys):
                start += 1
            frontier = start
        base[state] = start
        for k in keys:
            used[start + k] = 1
            check[start + k] = state
            todo.append((children[node][k], start + k))
    # A last state and any byte still lead to a place inside the arrays.
    end = len(used.rstrip(b"\0")) + 256
    base, check, piece = base[:end], check[:end], piece[:end]
    return base, check, piece


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback.

    A model that was trained by merging pairs has no probabilities, only the
    order of its merges; its pieces then get the log of their share under
    Zipf's law, by that order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    plain = {model.id_to_piece(k).encode(): k for k in numbers
             if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
    if any(MARKER in x.decode().lstrip(MARKER) for x in plain):
        raise ValueError("a piece runs on from one word into the next")
    score = np.array([model.get_score(k) for k in numbers], float)
    order = np.array(sorted(plain.values()))
    if len(order) > 1 and np.allclose(np.diff(score[order]), -1):
        score[order] = -np.log(np.arange(2, len(order) + 2))
    bytes_of = {int(model.id_to_piece(k)[3:5], 16): k for k in numbers if model.is_byte(k)}
    if len(bytes_of) < 256:
        raise ValueError("the vocabulary has no byte pieces")
    surface = [b""] * len(score)
    for text, k in plain.items():
        surface[k] = text.replace(MARKER.encode(), b" ")
    for byte, k in bytes_of.items():
        surface[k] = bytes([byte])
    return Vocabulary(*build_trie(plain), score, np.array([bytes_of[b] for b in range(256)], np.int32), tuple(surface))


def best_pieces(words: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The piece numbers of the best path through each word."""
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(x) for x in words])
    stops = np.cumsum(sizes)
    starts = stops - sizes
    word_stop, word_start = np.repeat(stops, sizes), np.repeat(starts, sizes)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    # All pieces that begin at each character: (begin, end, piece).
    found, at, state, length = [], heads, np.zeros(len(heads), np.int64), 0
    next_head = np.minimum(np.append(heads[1:], len(data)), word_stop[heads])
    single = np.zeros(len(heads), bool)
    index = np.arange(len(heads))
    while len(at):
        inside = at + length < word_stop[at]
        at, state, index = at[inside], state[inside], index[inside]
        step = vocabulary.base[state] + data[at + length]
        alive = vocabulary.check[step] == state
        at, state, index, length = at[alive], step[alive], index[alive], length + 1
        ends = vocabulary.piece[state] >= 0
        found.append((at[ends], at[ends] + length, vocabulary.piece[state[ends]]))
        single[index[ends & (at + length == next_head[index])]] = True
    found.append((heads[~single], next_head[~single], np.full((~single).sum(), -1)))
    begin, end, piece = (np.concatenate([x[k] for x in found]) for k in range(3))
    score = np.where(piece >= 0, vocabulary.score[piece], vocabulary.score.min() - PENALTY)
    # Words take the step of the same place at once; pieces from one place end at different ones.
    place = begin - word_start[begin] if len(begin) else begin
    order = np.argsort(place, kind="stable")
    begin, end, piece, score = begin[order], end[order], piece[order], score[order]
    cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
    total, back = np.full(len(data) + len(words) + 1, -np.inf), np.zeros(len(data) + len(words) + 1, np.int64)
    # Each word has one position more than bytes, for its end.
    shift = np.repeat(np.arange(len(words)), sizes)
    first, last = begin + shift[begin], end + shift[begin]
    total[starts + np.arange(len(words))] = 0
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        reached = total[first[a:b]] + score[a:b]
        better = np.flatnonzero(reached > total[last[a:b]]) + a
        total[last[better]] = reached[better - a]
        back[last[better]] = better
    # Back from the ends of all words at once.
    position, word, steps = stops + np.arange(len(words)), np.arange(len(words)), []
    begins = starts + np.arange(len(words))
    while len(word):
        going = position > begins[word]
        position, word = position[going], word[going]
        steps.append((word, back[position]))
        position = first[back[position]]
    word, edge = (np.concatenate([x[k] for x in reversed(steps)]) for k in range(2))
    order = np.argsort(word, kind="stable")
    word, edge = word[order], edge[order]
    # Characters without a piece become one piece for each byte.
    counts = np.where(piece[edge] >= 0, 1, end[edge] - begin[edge])
    heads = np.cumsum(counts) - counts
    source = np.repeat(begin[edge], counts) + np.arange(counts.sum()) - np.repeat(heads, counts)
    numbers = np.where(np.repeat(piece[edge], counts) >= 0, np.repeat(piece[edge], counts), vocabulary.byte_piece[data[source]])
    numbers, cuts = numbers.astype(np.int32), np.cumsum(np.bincount(word, counts, len(words)).astype(int)).tolist()
    return [numbers[a:b] for a, b in zip([0, *cuts], cuts)]


def cut_words(words: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """``best_pieces`` of any number of words, some at a time; words of like length go together."""
    order = sorted(range(len(words)), key=lambda k: len(words[k]))
    found, start = [None] * len(words), 0
    while start < len(order):
        stop, size = start, 0
        while stop < len(order) and (stop == start or size < LATTICE_BYTES):
            size, stop = size + len(words[order[stop]]), stop + 1
        part = order[start:stop]
        for k, pieces in zip(part, best_pieces([words[k] for k in part], vocabulary), strict=True):
            found[k] = pieces
        start = stop
    return found


def _cut_word(word: str) -> list[str]:
    """A word in the form of the pieces; a marker that stands in the text itself is set apart."""
    return re.split(f"({MARKER})", word)


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[np.ndarray | None]:
    """Piece numbers of every text; a space is put before the first word."""
    words = [None if text is None else WORD.findall(" " + text) for text in texts]
    distinct = {word: None for found in words if found for word in found}
    plain = [word for word in distinct if MARKER not in word]
    distinct.update(zip(plain, cut_words([x.replace(" ", MARKER).encode() for x in plain], vocabulary), strict=True))
    literal = vocabulary.byte_piece[list(MARKER.encode())]
    for word in [x for x in distinct if MARKER in x]:
        distinct[word] = np.concatenate([literal if x == MARKER else best_pieces([x.replace(" ", MARKER).encode()], vocabulary)[0]
                                         for x in _cut_word(word) if x])
    return [None if found is None else np.concatenate([distinct[x] for x in found]) for found in words]


def decode_pieces(pieces: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ``pieces``, without the space that encoding put first."""
    return b"".join(map(vocabulary.surface.__getitem__, pieces.tolist()))[1:].decode()


def _encoded(texts: list[str | None], vocabulary: Vocabulary) -> pa.StructArray:
    """Pieces of some texts, and whether they decode to them, as Arrow columns."""
    pieces = encode_texts(texts, vocabulary)
    same = [None if text is None else decode_pieces(x, vocabulary) == text for text, x in zip(texts, pieces)]
    offsets = np.cumsum([0, *(0 if x is None else len(x) for x in pieces)]).astype(np.int32)
    numbers = np.concatenate([np.zeros(0, np.int32), *(x for x in pieces if x is not None)])
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers, pa.int32()),
                                   mask=pa.array([x is None for x in pieces], pa.bool_()))
    return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["piece_ids", "round_trip"])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` plus piece_ids and round_trip (whether decoding returned the text).

    Columns of those names are replaced.  A null text has null pieces; an empty
    one has the piece of a single space.  ``model_path`` is read on the driver.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        found, start = [_encoded([], sent.value)], 0
        while start < len(texts):
            most = BATCH_BYTES + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, most, "right")))
            found.append(_encoded(texts[start:stop].to_pylist(), sent.value))
            start = stop
        return pa.concat_arrays(found)

    return docs.drop("piece_ids", "round_trip").withColumn("_encoded", encode("text")).select(
        *[f"`{c}`" for c in docs.columns if c not in ("piece_ids", "round_trip")], "_encoded.*")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's pieces, how many there are, and whether they decode to its text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, model_path or default_model()).select(
        "doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids", "round_trip")
