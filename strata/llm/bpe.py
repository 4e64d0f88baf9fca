"""BPE encoding of whole texts, long ones by tree concatenation, and decoding.

``encode`` adds a text's token ids as a binary column of little-endian unsigned
32-bit integers, ``decode`` turns such a column back into text.  Ids equal those
of the tokenizers library for the whole text, without special tokens added.

A text longer than ``leaf`` code points is halved until the pieces are short
enough, and the pieces are encoded together, in parallel.  Two neighbours are joined
by encoding a window of text around the cut, which grows until it has a token in
common with the left piece and one with the right piece: the same id at the same
place.  Tokens of a BPE encoding stay valid next to the neighbours they have, so
left tokens up to the first common one, the window's tokens between the two and
right tokens from the second are the encoding of the joined text.

Within short texts and pieces, words recur.  They are cut off before blanks, which
no token crosses, and their ids remembered, so the library sees each only once.  NULL and empty texts give no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import by_size, in_small_batches, read_documents

#: Texts above this many code points are encoded as a tree of pieces.
LEAF = 16_384
_WINDOW = 64
_REMEMBERED = 500_000
#: New words that share a text.
_TOGETHER = 500
#: Short texts that are encoded together.
_TEXTS = 2000

#: Words that can be encoded together: on a line each, or one after the other.
_OWN_LINE = re.compile(r" ?\S+").fullmatch
_OWN_BLANK = re.compile(r" \S+").fullmatch

#: Words above this many code points have marks within them.
_LONG_WORD = 256

#: Words at either end of a piece that all have marks; of the others, one in so many has.
_ENDS = 64

#: Bytes that white space may begin with: its own characters below 128, and first bytes of longer ones.
_MAYBE_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])

#: Ids, and marks: numbers of tokens whose place in the text is known, and those places.
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def _white_before(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 character before each place may be white space; other signs of two or three bytes can count as such."""
    one, two, three = (letters[np.maximum(at - k, 0)] for k in (1, 2, 3))
    longer = (two == 0xC2) | (three == 0xE1) & (two == 0x9A) | (three == 0xE2) & (two <= 0x81) | (three == 0xE3) & (two == 0x80)
    return np.where(one < 128, _MAYBE_WHITE[one], longer)


def _sums(sizes: np.ndarray) -> np.ndarray:
    """Where each of several things of these sizes begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes)))


def _letter_before(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is an ASCII letter, or an accented Latin or Cyrillic one of two bytes.

    These stay letters when a tokenizer normalises them.  Others, such as the dotted capital I, become a letter
    and a combining mark, which joins a point behind it.
    """
    one, two = letters[np.maximum(at - 1, 0)], letters[np.maximum(at - 2, 0)]
    accented = (two == 0xC3) & (one != 0x97) & (one != 0xB7) | (two == 0xD0) | (two == 0xD1)
    return np.where(one < 128, ((one | 32) >= 97) & ((one | 32) <= 122), accented)


def load_tokenizer(path: str):
    """A tokenizer file as it is: no truncation, no padding.

    The library would start a thread for every core of the machine, which its executor's other tasks need.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokens(tokenizer, text: str, shift: int) -> Tokens:
    """Encoding of a part of a text that begins at ``shift``, with a mark on each token that begins a character.

    A token with a blank in front is marked where its word begins, whether the tokenizer counts the blank or not.
    """
    encoding = tokenizer.encode(text, add_special_tokens=False)
    ids, places = np.array(encoding.ids, np.uint32), np.array(encoding.offsets, np.int64).reshape(-1, 2)
    starts, ends = places[:, 0], places[:, 1]
    marks = np.flatnonzero((ends > starts) & (starts >= np.concatenate(([0], ends[:-1]))))
    at = [a + (text[a] == " " and not text[a + 1 : a + 2].isspace()) for a in starts[marks].tolist()]
    return ids, marks, np.array(at, np.int64) + shift


def _common(a: Tokens, b: Tokens, low: int, high: int) -> list[tuple[int, int]]:
    """Numbers in ``a`` and ``b`` of equal tokens marked at the same place from ``low`` to before ``high``."""

    def found(t: Tokens) -> dict[tuple[int, int], int]:
        ids, marks, at = t
        first, last = np.searchsorted(at, (low, high))
        some = marks[first:last]
        return dict(zip(zip(ids[some].tolist(), at[first:last].tolist()), some.tolist()))

    left, right = found(a), found(b)
    return [(i, right[k]) for k, i in left.items() if k in right]


def join_pieces(tokenizer, text: str, left: Tokens, right: Tokens, span: tuple[int, int, int]) -> Tokens:
    """Encoding of ``text[begin:end]`` from those of its halves, cut at ``middle``; ``span`` holds the three."""
    begin, middle, end = span
    reach = _WINDOW
    while True:
        a, b = max(begin, middle - reach), min(end, middle + reach)
        window = _tokens(tokenizer, text[a:b], a)
        n = len(window[0])
        # The window's own outermost tokens may be cut off, unless the text ends there too.
        ahead = [(0, 0)] if a == begin else [(i, j) for i, j in _common(left, window, a, middle) if j > 0]
        after = [(n, len(right[0]))] if b == end else [(j, k) for j, k in _common(window, right, middle, b) if j < n - 1]
        if ahead and after:
            (i, j), (last, k) = ahead[-1], after[0]
            parts, size = ((left, 0, i), (window, j, last), (right, k, len(right[0]))), 0
            out = []
            for (ids, marks, at), x, y in parts:
                low, high = np.searchsorted(marks, (x, y))
                out.append((ids[x:y], marks[low:high] + (size - x), at[low:high]))
                size += max(0, y - x)
            return tuple(map(np.concatenate, zip(*out)))
        reach *= 2


class WordCache:
    """Encodes texts from remembered pieces, each a word with the blank before it.

    ``known`` numbers the pieces; ``tokens_of`` holds their ids one after the other, and ``at`` where each one's begin.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()
        # Where a line end is a token of its own, it shows where pieces that are encoded together end.
        line_end = tokenizer.encode(" a\n b", add_special_tokens=False).ids
        alone = tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_end = alone[0] if len(alone) == 1 and line_end.count(alone[0]) == 1 else None

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens_of, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def pieces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The texts cut before blanks and around line ends that stand between two other characters.

        Gives the distinct pieces, the number of each piece in order, and where each text's pieces begin.
        Points and commas between a letter and white space are cut off too, so a word is the same with and without.
        No token crosses such a cut.  Where several white-space characters meet, the tokenizer may take
        some together, so there the only cut is before a blank that follows none.
        """
        column = pa.array(texts, pa.large_string())
        _, edges, data = column.buffers()
        edges = np.frombuffer(edges, np.int64)[: len(texts) + 1]
        if not edges[-1]:
            return [], np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        letters = np.frombuffer(data, np.uint8)[: edges[-1]]
        cut = np.zeros(len(letters) + 1, bool)
        blanks, lines = np.flatnonzero(letters == 32), np.flatnonzero(letters == 10)
        cut[blanks[~_white_before(letters, blanks)]] = True
        alone = lines[~_white_before(letters, lines) & ~_MAYBE_WHITE[letters[np.minimum(lines + 1, len(letters) - 1)]]]
        cut[alone] = cut[alone + 1] = True
        cut[edges] = True
        points = np.flatnonzero((letters == 44) | (letters == 46))
        points = points[cut[points + 1] & _letter_before(letters, points)]
        cut[points] = True
        starts = np.flatnonzero(cut)
        coded = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(starts, edges)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in parallel; those that are a word share a text.

        Line ends can stand between any of them, otherwise each must begin with its own blank.
        """
        shared = _OWN_LINE if self.line_end is not None else _OWN_BLANK
        plain = list(filter(shared, pieces))
        single = [p for p in pieces if not shared(p)] if len(plain) < len(pieces) else []
        runs = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        ids, sizes = [self.tokens_of], [np.diff(self.at)]
        if self.line_end is not None:
            for e in self.tokenizer.encode_batch_fast(["\n".join(r) for r in runs], add_special_tokens=False):
                found = np.array(e.ids, np.uint32)
                inner = found != self.line_end
                ends = np.concatenate(([-1], np.flatnonzero(~inner), [len(found)]))
                ids.append(found[inner])
                sizes.append(np.diff(ends) - 1)
        else:
            for r, e in zip(runs, self.tokenizer.encode_batch(["".join(r) for r in runs], add_special_tokens=False)):
                ids.append(np.array(e.ids, np.uint32))
                starts = np.fromiter(map(itemgetter(0), e.offsets), np.int64, len(ids[-1]))
                ends = np.searchsorted(starts, np.cumsum([len(p) for p in r[:-1]]))
                sizes.append(np.diff(np.concatenate(([0], ends, [len(starts)]))))
        for e in self.tokenizer.encode_batch_fast(single, add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            sizes.append(np.array([len(ids[-1])]))
        self.known.update(zip(chain(plain, single), count(len(self.known))))
        self.tokens_of, self.at = np.concatenate(ids), _sums(np.concatenate(sizes))

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """Numbers of distinct pieces, all of them known."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        if missing := [p for p in pieces if p not in self.known]:
            self._learn(missing)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Ids of all texts and where each piece's begin, then what ``pieces`` gives."""
        distinct, number, first = self.pieces(texts)
        known = self._numbers(distinct)[number]
        sizes = self.at[known + 1] - self.at[known]
        begin = _sums(sizes)
        ids = self.tokens_of[np.repeat(self.at[known] - begin[:-1], sizes) + np.arange(begin[-1])]
        return ids, begin, distinct, number, first

    def ids(self, texts: list[str]) -> list[bytes]:
        ids, begin, _, _, first = self._encode(texts)
        edges = begin[first].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    def tokens(self, texts: list[str]) -> list[Tokens]:
        """Ids of each text, with marks on words and on the tokens within long words.

        Pieces are joined at their ends, so words further inside have a mark only now and then.
        """
        ids, begin, distinct, number, first = self._encode(texts)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))[number]
        out = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            n, tokens, places = b - a, begin[a : b + 1] - begin[a], _sums(lengths[a:b])
            marks, at = [], []
            for i in sorted({*range(min(n, _ENDS)), *range(0, n, _ENDS), *range(max(0, n - _ENDS), n)}):
                piece = distinct[number[a + i]]
                blank = piece[0] == " "
                head = piece[blank : blank + 1]
                if tokens[i + 1] > tokens[i] and head and not head.isspace():
                    marks.append(tokens[i])
                    at.append(places[i] + blank)
            marks, at = np.array(marks, np.int64), np.array(at, np.int64)
            for i in np.flatnonzero(lengths[a:b] > _LONG_WORD).tolist():
                _, more, inside = _tokens(self.tokenizer, distinct[number[a + i]], int(places[i]))
                marks, at = np.concatenate((marks, more + tokens[i])), np.concatenate((at, inside))
            order = np.lexsort((at, marks))
            out.append((ids[begin[a] : begin[b]], marks[order], at[order]))
        return out


def encode_long(cache: WordCache, texts: list[str], leaf: int = LEAF) -> list[np.ndarray]:
    """Ids of each long text: the pieces of all are encoded together, then joined pairwise up each text's tree."""
    trees = []
    for text in texts:
        cuts = [0, len(text)]
        while cuts[1] - cuts[0] > leaf:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        trees.append(list(zip(cuts, cuts[1:])))
    leaves, out = iter(cache.tokens([text[a:b] for text, spans in zip(texts, trees) for a, b in spans])), []
    for text, spans in zip(texts, trees):
        level = [(a, b, (ids, marks, at + a)) for (a, b), (ids, marks, at) in zip(spans, leaves)]
        while len(level) > 1:
            joined = [
                (a, c, join_pieces(cache.tokenizer, text, x, y, (a, b, c)))
                for (a, b, x), (_, c, y) in zip(level[0::2], level[1::2])
            ]
            level = joined + level[len(joined) * 2 :]
        out.append(level[0][2][0])
    return out


@lru_cache(maxsize=2)
def _worker_cache(path: str) -> WordCache:
    """One cache for each tokenizer file in a Python worker, which runs many tasks."""
    return WordCache(load_tokenizer(path))


def encode_texts(path: str, texts: list[str | None], leaf: int = LEAF) -> list[bytes]:
    """Ids of each text by the tokenizer file at ``path``, as little-endian unsigned 32-bit integers."""
    cache, out = _worker_cache(path), []
    for at in range(0, len(texts), _TEXTS):
        some = [t or "" for t in texts[at : at + _TEXTS]]
        short = iter(cache.ids([t for t in some if len(t) <= leaf]))
        long = iter(encode_long(cache, [t for t in some if len(t) > leaf], leaf))
        out += [next(short) if len(t) <= leaf else next(long).tobytes() for t in some]
    return out


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", to: str = "ids", leaf: int = LEAF) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the binary column ``to``, replacing one of that name.

    The tokenizer file is read by every task and must be at ``tokenizer_path`` on all executors.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        # A few texts at a time become Python strings.
        some = (texts.slice(at, 500).to_pylist() for at in range(0, len(texts), 500))
        return pa.array(chain.from_iterable(encode_texts(tokenizer_path, t, leaf) for t in some), pa.binary())

    return in_small_batches(docs).withColumn(to, ids(F.col(text)))


@lru_cache(maxsize=2)
def _token_strings(path: str) -> np.ndarray | None:
    """The tokens' own strings, if the tokenizer has no decoder: the library then puts a blank between them."""
    tokenizer = _worker_cache(path).tokenizer
    if tokenizer.decoder is not None:
        return None
    return np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)


def decode_ids(path: str, ids: bytes | None) -> str:
    """Text of token ids as ``encode_texts`` gives them, special tokens included; NULL and no ids give an empty text."""
    found, strings = np.frombuffer(ids or b"", np.uint32), _token_strings(path)
    if strings is not None:
        return " ".join(strings[found].tolist())
    return _worker_cache(path).tokenizer.decode(found.tolist(), skip_special_tokens=False)


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in ``ids``, special tokens included, in column ``to``.

    NULL and empty ids give an empty text.
    """

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array((decode_ids(tokenizer_path, v.as_py()) for v in column), pa.string())

    return docs.withColumn(to, texts(F.col(ids)))


def token_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them.

    Texts are encoded and decoded in the same worker, a few at a time, and only the digests leave it.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = [
                (len(ids) // 4, sha256(ids).hexdigest(), sha256(decode_ids(tokenizer_path, ids).encode()).hexdigest())
                for ids in encode_texts(tokenizer_path, batch.column("text").to_pylist())
            ]
            columns = [batch.column("doc_id"), *map(pa.array, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def run_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_round_trip(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
