"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece that they would form, and always merges the best pair, the leftmost
first.  Pieces never reach over the start of a word, so every distinct word of
a block is encoded once, and all words take their next merge together with
array operations.  A long word has a queue of its own, so its merges are not
searched for anew each time.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seqgrid.llm.text import Texts, blocks

SPACE = "▁"
BLOCK = 2 << 20
# Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 500_000
# Words with more characters are merged one at a time.
LONG_WORD = 400


class Pieces:
    """A vocabulary's tables, read from the bytes of a model file with identity normalisation."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        names = [self.library.id_to_piece(i) for i in range(n)]
        ids = {names[i]: i for i in range(n) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces of this vocabulary reach over the start of a word")
        self.byte_ids = np.array([names.index(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Characters that are no piece can still be part of one; they get ids from n on.
        symbols = dict(ids)
        for piece in ids:
            for c in piece:
                symbols.setdefault(c, n + len(symbols))
        self.n = n
        self.chars = np.full(0x110000, -1, np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.chars[ord(s)] = i
        self.chars[32] = self.chars[ord(SPACE)]
        pairs = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs[symbols[piece[:k]] << 32 | symbols[piece[k:]]] = i
        scores = np.array([self.library.get_score(i) for i in range(n)])
        # Rank 1 is the best score; equal scores share a rank.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32) + 1
        self.pairs = pairs
        self._fill(pairs)
        merging = {c for piece in ids if len(piece) > 1 for c in piece}
        # ASCII characters that never merge end a word, so that words repeat more often.
        self.alone = np.zeros(256, bool)
        self.alone[[b for b in range(128) if chr(b) not in merging and b != 32]] = True
        decoded = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self.byte_ids):
            decoded[i] = bytes([b])
        self.decoded = decoded
        self._forget()
        self.digits = np.array([list(str(i).encode().ljust(6, b"\0")) for i in range(n)], np.uint8)
        self.digits[np.arange(n), [len(str(i)) for i in range(n)]] = ord(",")

    def _fill(self, pairs: dict[int, int]) -> None:
        """An open hash table from pairs to pieces."""
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.keys, self.values = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, np.int32)
        at, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[at] == -1
            self.keys[at[free]], self.values[at[free]] = keys[free], values[free]
            left = self.keys[at] != keys
            keys, values, at = keys[left], values[left], (at[left] + 1) & (1 << 21) - 1

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        at, out = self._slot(keys), np.full(len(keys), -1, np.int32)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            found = self.keys[at]
            hit = found == keys
            out[open_[hit]] = self.values[at[hit]]
            more = ~hit & (found != -1)
            open_, keys, at = open_[more], keys[more], (at[more] + 1) & (1 << 21) - 1
            if not len(open_):
                break
        return out

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words end to end, and how many each word has."""
        size = end - start
        word = np.repeat(np.arange(len(start)), size)
        at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size - start, size)
        raw = np.concatenate([data[at], np.zeros(3, np.uint8)]).astype(np.int32)
        lead = np.flatnonzero((raw[:-3] & 0xC0) != 0x80)
        b0, b1, b2, b3 = (raw[lead + k] for k in range(4))
        point = np.where(b0 < 0x80, b0, np.where(b0 < 0xE0, (b0 & 31) << 6 | b1 & 63, np.where(
            b0 < 0xF0, (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63, (b0 & 7) << 18 | (b1 & 63) << 12 | (b2 & 63) << 6 | b3 & 63)))
        symbol, owner = self.chars[point], word[lead]
        width = np.diff(np.append(lead, len(word)))
        symbol, owner, first = self._merge(symbol, owner)
        # What is no piece goes out as its bytes.
        spelled = (symbol < 0) | (symbol >= self.n)
        repeat = np.where(spelled, width[first], 1)
        ids = np.repeat(symbol, repeat)
        inner = np.arange(len(ids)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        fallback = np.repeat(spelled, repeat)
        ids[fallback] = self.byte_ids[raw[(np.repeat(lead[first], repeat) + inner)[fallback]]]
        return ids, np.bincount(np.repeat(owner, repeat), minlength=len(start))

    def _merge(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge until no word has a pair left: the symbols, their words and the place of their first character."""
        place = np.arange(len(symbol))
        done: list[tuple[np.ndarray, ...]] = []
        never = np.int32(2 ** 31 - 1)

        def agenda(left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            piece = np.full(len(left), -1, np.int32)
            piece[same] = self.merged(left[same], right[same])
            return piece, np.where(piece >= 0, self.rank[piece], never)

        count = np.bincount(owner)
        for word in np.flatnonzero(count > LONG_WORD):
            a, b = np.searchsorted(owner, [word, word + 1])
            merged, kept = self._merge_long(symbol[a:b])
            done.append((merged, np.full(len(kept), word), a + kept))
        if done:
            short = count[owner] <= LONG_WORD
            symbol, owner, place = symbol[short], owner[short], place[short]
        same = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
        piece, rank = agenda(symbol, np.append(symbol[1:], -1)[:len(symbol)], same)
        while len(symbol):
            head = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            count = np.diff(np.append(head, len(owner)))
            best = np.minimum.reduceat(rank, head)
            finished = best == never
            if finished.any():
                out = np.repeat(finished, count)
                done.append((symbol[out], owner[out], place[out]))
                symbol, owner, place, piece, rank = (x[~out] for x in (symbol, owner, place, piece, rank))
                best, count = best[~finished], count[~finished]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, count))
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]  # the leftmost of each word
            symbol[hits] = piece[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            now = hits - np.arange(len(hits))  # every earlier word has lost one symbol
            symbol, owner, place, piece, rank = (x[keep] for x in (symbol, owner, place, piece, rank))
            before = now[(now > 0) & (owner[now - 1] == owner[now])] - 1
            changed = np.concatenate([now, before])
            after = np.minimum(changed + 1, len(symbol) - 1)
            piece[changed], rank[changed] = agenda(
                symbol[changed], symbol[after], (after > changed) & (owner[after] == owner[changed]))
        if not done:
            return symbol, owner, place
        symbol, owner, place = map(np.concatenate, zip(*done))
        order = np.argsort(place)
        return symbol[order], owner[order], place[order]

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge one word: its symbols, and where in the word each of them begins."""
        n, symbol, rank, pairs = len(symbols), symbols.tolist(), self.rank, self.pairs
        after, before, gone = list(range(1, n + 1)), list(range(-1, n - 1)), -2
        piece = self.merged(symbols[:-1], symbols[1:])
        at = np.flatnonzero(piece >= 0)
        agenda = list(zip(rank[piece[at]].tolist(), at.tolist(), (symbols[at].astype(np.int64) << 32 | symbols[at + 1]).tolist()))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if symbol[i] == gone or j == n or symbol[i] << 32 | symbol[j] != pair:
                continue  # one of the two has merged with another neighbour
            symbol[i], symbol[j], after[i] = pairs[pair], gone, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    key = symbol[left] << 32 | symbol[right]
                    if symbol[left] >= 0 and key in pairs:
                        heapq.heappush(agenda, (int(rank[pairs[key]]), left, key))
        found = np.array(symbol, np.int32)
        kept = np.flatnonzero(found != gone)
        return found[kept], kept

    def encode(self, column: pa.Array, check: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts end to end, and where each text's ids begin and end.

        ``check`` compares every word met for the first time with the library.
        """
        column = column.fill_null("").cast(pa.large_string())
        filled = pc.not_equal(column, "")
        spaced = pc.binary_join_element_wise(pa.scalar("", column.type), column, pa.scalar(" ", column.type))
        column = pc.if_else(filled, spaced, column)  # a text is encoded as if after a space
        texts = Texts(pc.replace_substring(column, SPACE, " "))
        space, alone = texts.data == 32, self.alone[texts.data]
        first = np.zeros(len(space), bool)
        if len(space):
            first[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
            first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(space))[:len(start)]
        words, sample, which = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
        place = self._learn(words, texts, start[sample], end[sample], check)[which]
        begin, count = self.begin[place], self.size[place]
        at = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        totals = np.concatenate([[0], np.cumsum(count)])
        return self.ids[at], totals[np.searchsorted(start, texts.offsets)]

    def _learn(self, words: np.ndarray, texts: Texts, start: np.ndarray, end: np.ndarray, check: bool) -> np.ndarray:
        """Where each word lies in the tables of known words, after encoding those that are new."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, words), max(0, len(self.known) - 1))
        new = self.known[at] != words if len(self.known) else np.ones(len(words), bool)
        if new.any():
            ids, size = self.encode_words(texts.data, start[new], end[new])
            begin = np.cumsum(size) - size
            if check:
                self._check(texts.strings(start[new], end[new]), ids, begin, size)
            known = np.concatenate([self.known, words[new]])
            order = np.argsort(known, kind="stable")
            self.begin = np.concatenate([self.begin, begin + len(self.ids)])[order]
            self.size = np.concatenate([self.size, size])[order]
            self.known, self.ids = known[order], np.concatenate([self.ids, ids])
        return np.searchsorted(self.known, words)

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _check(self, words: list[str], ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        """Raise if the library encodes any of these words otherwise.

        The library puts a space before a text, so a word without one follows a
        character that never merges.
        """
        lead = chr(np.flatnonzero(self.alone)[0])
        skip = len(self.library.encode(lead))
        spaced = [w.startswith(" ") for w in words]
        found = self.library.encode([w[1:] if s else lead + w for w, s in zip(words, spaced)], num_threads=1)
        found = [f if s else f[skip:] for f, s in zip(found, spaced)]
        # A lone space before the end is dropped by the library as an empty text.
        found = [f or [int(self.chars[32])] for f in found]
        flat = np.fromiter((i for f in found for i in f), np.int32)
        if not np.array_equal(flat, ids) or not np.array_equal(np.fromiter(map(len, found), np.int64, len(found)), size):
            wrong = next(w for w, f, b, n in zip(words, found, begin, size) if not np.array_equal(f, ids[b:b + n]))
            raise AssertionError(f"the sentencepiece library encodes {wrong!r} otherwise")

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids; begin and end ids are left out, and so is the leading space."""
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """One set of tables and known words for all tasks of a Python worker."""
    return Pieces(model)


def encode_documents(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text",
                     with_ids: bool = True, with_text: bool = False, check: bool = True) -> DataFrame:
    """One row per document: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256``, and on request the ``ids`` and the ``decoded`` text.

    No begin or end ids.  NULL and empty texts have no ids.  With ``check``,
    new words of every block are compared with the sentencepiece library.  Repeated
    rows are encoded alike; other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)[doc_id]
    schema = (f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
              + ", ids array<int>" * with_ids + ", decoded string" * with_text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for block in blocks(batches, size=BLOCK):
            column = block.column("text")
            ids, bounds = pieces.encode(column, check)
            sums, texts = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                digits = pieces.digits[ids[a:b]]
                sums.append(hashlib.sha256(digits[digits > 0].tobytes()[:-1]).hexdigest())
                texts.append(pieces.decode(ids[a:b]))
            columns = [block.column("id"), pa.array(np.diff(bounds)), pa.array(sums),
                       pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            if with_text:
                columns.append(pa.array(texts))
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids, *["decoded"] * with_text]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.selectExpr(f"`{doc_id}` AS id", f"`{text}` AS text").mapInArrow(run, schema).withColumnRenamed("id", doc_id)
