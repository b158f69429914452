"""Token counts of whole texts and of every prefix, for budgets and truncation without encoding again.

For each distinct word one pass over its letters gives the number of tokens of all its prefixes: the last token of a
prefix is the one that merging leaves next to the last token of the rest. A text's counts are its words' counts,
added up. Words are the tokenizer's own: runs of letters, digits or other signs with the space before them.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from railcast.llm.tables import map_batches, read_table

#: Tokens that a document may have; longer ones are over the limit.
LIMIT = 512
#: Words and pairs of tokens that a Python worker remembers; then it starts afresh.
KNOWN_WORDS = 1_000_000
KNOWN_PAIRS = 600_000
#: Two token ids as one number: an odd factor above all ids, so that the numbers' low bits differ.
PAIR = 16_777_259

# The tokenizer's white space: Python's without four control characters.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"(?:[^\s\w]|[_\x1c-\x1f])"
WORDS = re.compile(rf" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?{OTHER}+|{SPACE}+(?!{OTHER}|\w)|{SPACE}+")
INNER_BLANKS = re.compile(rf"{SPACE}{{2,}}(?={OTHER}|\w)")
KINDS = [re.compile(p) for p in (r"[^\W\d_]", r"\d", OTHER)]


class TokenCounter:
    """Counts the tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.merge, self.cut = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
        if [w for w, _ in self.cut("a  b1")] != ["a", "Ġ", "Ġb", "1"] or tokenizer.normalizer is not None:
            raise ValueError("not a byte-level tokenizer with a space before words")
        added = tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self.tokens = tokenizer.get_vocab(with_added_tokens=False)
        self.names = {i: token for token, i in self.tokens.items()}
        self.endings = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.endings.add_word(token, (len(token), i))
        self.endings.make_automaton()
        # Bytes that print stand for themselves; the others, in order, for the alphabet's further letters.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        further = iter(c for c in alphabet if ord(c) > 255)
        self.letters = {b: b if chr(b) in alphabet else next(further) for b in range(256)}
        self.apart, self.merging = set(), set()
        # A contraction's first two letters alone are two words.
        self.start = {w: np.array([1, 1, -1], "<i2").tobytes() for w in ("'re", "'ve", "'ll")}
        self.words = dict(self.start)
        self.checked, self.odd = set(), set()

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging leaves two tokens as they are when they stand side by side."""
        both = [self.names[i] for i in divmod(pair, PAIR)]
        apart = [t.value for t in self.merge("".join(both))] == both
        (self.apart if apart else self.merging).add(pair)
        return apart

    def _learn(self, word: str) -> None:
        """By how much each letter of a new word changes the number of tokens of the prefix that it ends."""
        data = word.encode("utf-8", "surrogatepass")
        apart, last, counts, done = self.apart, [0], [0], 0
        for end, (size, token) in self.endings.iter(data.decode("latin-1").translate(self.letters)):  # by end, longest first
            if end < done:
                continue
            start = end + 1 - size
            if start and (pair := last[start] * PAIR + token) not in apart and (pair in self.merging or not self._stay_apart(pair)):
                continue
            last.append(token)
            counts.append(counts[start] + 1)
            done = end + 1
        if len(data) > len(word):  # at the last byte of each letter
            counts = [counts[at] for at, byte in enumerate(data) if byte & 0xC0 != 0x80] + counts[-1:]
        self.words[word] = array("h", map(sub, counts[1:], counts)).tobytes()

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            for letter in set(text).difference(self.checked):
                kind = next((i for i, p in enumerate(KINDS) if p.match(letter)), None)
                self.checked.add(letter)
                if kind != next((i for i, x in enumerate("a1!") if len(self.cut(x + letter)) == 1), None):
                    self.odd.add(letter)
            if self.odd and not self.odd.isdisjoint(text):  # letters of newer or older Unicode versions
                return [text[a:b] for _, (a, b) in self.cut(text)]
        return WORDS.findall(text)

    def _ordinary(self, text: str) -> np.ndarray:
        """For each letter, the tokens of the text up to it, special strings taken as ordinary text."""
        words, blanks = self._split(text), list(INNER_BLANKS.finditer(text))
        known = self.words
        for word in set(words).union(b.group() for b in blanks).difference(known):
            self._learn(word)
        counts = np.cumsum(np.frombuffer(b"".join(map(known.__getitem__, words)), "<i2"), dtype=np.int64)
        for run in blanks:  # cut behind them, they are one word
            start = run.start()
            counts[run.end() - 1] = np.frombuffer(known[run.group()], "<i2").sum() + (counts[start - 1] if start else 0)
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:n]`` for each n from 0 to the text's length."""
        parts, total, at = [np.zeros(1, np.int64)], 0, 0
        for found in self.special.finditer(text):
            counts = self._ordinary(text[at : found.end() - 1])  # a special string that is cut off is ordinary text
            before = found.start() - at
            parts.append(counts + total)
            total += 1 + (int(counts[before - 1]) if before else 0)
            parts.append(np.array([total]))
            at = found.end()
        if at < len(text):
            parts.append(self._ordinary(text[at:]) + total)
        if len(self.words) > KNOWN_WORDS:
            self.words = dict(self.start)
        if len(self.apart) + len(self.merging) > KNOWN_PAIRS:
            self.apart, self.merging = set(), set()
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT, with_prefixes: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, fit_chars and, if asked for, prefix_tokens.

    ``fit_chars`` is the length of the longest prefix of at most ``limit`` tokens. ``prefix_tokens`` holds the exact
    number of tokens of every prefix, the empty one first. Null text counts as empty; repeated rows and rows
    without an id each give a row. Special strings inside a text count as one token, as the tokenizer has it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def count(batches):
        counter = _counter(definition)
        for batch in batches:
            sizes, totals, fits, kept = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                counts = counter.prefixes(text)
                sizes.append(len(text) if text.isascii() else len(text.encode("utf-8", "surrogatepass")))
                totals.append(int(counts[-1]))
                fits.append(len(text) if totals[-1] <= limit else int(np.flatnonzero(counts <= limit)[-1]))
                if with_prefixes:
                    kept.append(counts.astype(np.int32))
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, totals, fits))]
            names = ["doc_id", "n_bytes", "n_tokens", "fit_chars"]
            if with_prefixes:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, fit_chars bigint" + ", prefix_tokens array<int>" * with_prefixes
    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), count, schema)


def tokens_before(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of a text's first ``n_chars`` characters, from its stored counts; null beyond the text."""
    return F.try_element_at(prefix_tokens, n_chars.cast("int") + 1)


def longest_fit(prefix_tokens: Column, limit: int) -> Column:
    """Characters of the longest prefix of at most ``limit`` tokens, from a text's stored counts."""
    fitting = F.transform(prefix_tokens, lambda count, at: F.when(count <= limit, at))
    return F.array_max(fitting).cast("long")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, whether that is over the limit, and where it would have to be cut."""
    counted = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fit_chars")
