"""SentencePiece encoding and decoding, one pass over the distinct words.

Words carry a mark for the space before them, and no piece reaches over a mark into the next word. So the
distinct words of a batch are encoded once: sorted, they are the depth-first walk of a trie, and the
forward results of a shared prefix are kept from one word to the next.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import map_batches, read_table, slices

MARK = "▁"
#: Words whose ids are kept before the older ones are looked through, and neighbours known to be stable or not.
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 250_000
#: Texts whose new words are encoded together.
STEP = 500
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceLattice:
    """The best split of words into pieces.

    ``scores`` has the pieces and their scores. For a unigram model the best path has the largest sum. For a
    merge model (BPE) a path counts only if every two neighbours are stable, that is, if merging their
    letters gives the same two pieces; exactly one path is, and it is the model's own result.
    """

    def __init__(self, scores: dict[str, float], merges: bool, unknown: float = -1e6) -> None:
        self.scores, self.merges, self.unknown = scores, merges, unknown
        self.tails = {piece[i:] for piece in scores for i in range(len(piece))}
        self.stable: dict[tuple[str, str], bool] = {}

    def merged(self, letters: str) -> list[str]:
        """Merges neighbours into the piece with the highest score, leftmost first, until none is left."""
        parts, never = list(letters), float("-inf")
        joined = lambda i: self.scores.get(parts[i] + parts[i + 1], never) if 0 <= i < len(parts) - 1 else never
        ranks = [joined(i) for i in range(len(parts))]
        while (best := max(ranks)) != never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            ranks[i] = joined(i)
            if i:
                ranks[i - 1] = joined(i - 1)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        if len(self.stable) >= KNOWN_PAIRS:
            self.stable.clear()
        fits = self.stable[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def _forward(self, word: str, ends: range, lengths: list[int], sums: list[float]) -> None:
        """For each end in ``ends``: the last piece of the best path over the letters before it, and its score."""
        scores, tails, stable = self.scores, self.tails, self.stable
        for end in ends:
            start, last, best = end - 1, 0, float("-inf")
            fitting = [start]  # a letter that is no piece stands alone
            while start and (piece := word[start - 1 : end]) in tails:
                start -= 1
                if piece in scores:
                    fitting.append(start)
            for start in reversed(fitting):
                piece = word[start:end]
                if self.merges:
                    before = word[start - lengths[start] : start]
                    fits = stable.get((before, piece))
                    if fits or fits is None and self._fits(before, piece):
                        last, best = end - start, sums[start] + scores.get(piece, self.unknown)
                        break
                elif (score := sums[start] + scores.get(piece, self.unknown)) > best:
                    last, best = end - start, score
            lengths.append(last)
            sums.append(best)

    def split(self, words) -> dict[str, list[str]]:
        """The pieces of every word."""
        out, last, lengths, sums = {}, "", [0], [0.0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del lengths[shared + 1 :], sums[shared + 1 :]
            self._forward(word, range(shared + 1, len(word) + 1), lengths, sums)
            pieces, at = [], len(word)
            while at:
                pieces.append(word[at - lengths[at] : at])
                at -= lengths[at]
            out[word], last = pieces[::-1], word
        return out


class PieceModel:
    """A SentencePiece model file's vocabulary, with this module's own encoding and decoding.

    The model has to keep all white space, put a mark before a text, and fall back to bytes.
    """

    def __init__(self, proto: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(MARK in p.lstrip(MARK) for p in scores) or model.encode(" a  b", out_type=str)[0] not in (MARK, MARK * 2):
            raise ValueError("this model changes white space or joins words")
        self.ids = {p: np.array([i], "<i4").tobytes() for p, i in zip(scores, plain)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.texts = [b""] * len(ids)
        for i in plain:
            self.texts[i] = model.id_to_piece(i).replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # Merge models number their pieces by rank: scores 0, -1, -2 and so on.
        self.lattice = PieceLattice(scores, merges=all(float(s).is_integer() for s in scores.values()))
        self.pairs = {p[i : i + 2] for p in scores for i in range(len(p) - 1)}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _byte_ids(self, piece: str) -> bytes:
        return np.array([self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")], "<i4").tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encodes new words. No piece holds the last two letters of some: there the last stands alone."""
        parts = {w: (w[:-1], w[-1]) for w in new if len(w) > 1 and w[-2:] not in self.pairs}
        missing = new.difference(parts).union(*parts.values()).difference(self.words)
        for word, pieces in self.lattice.split(missing).items():
            self.words[word] = b"".join([self.ids.get(p) or self._byte_ids(p) for p in pieces])
        for word, (stem, end) in parts.items():
            self.words[word] = self.words[stem] + self.words[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text as little-endian 32-bit integers."""
        split = []
        for text in texts:
            if "  " in text or MARK in text or text[:1] == " " or text[-1:] in ("", " "):
                split.append(WORDS.findall(MARK + text.replace(" ", MARK)) if text else [])
            else:
                split.append((MARK + text.replace(" ", " " + MARK)).split(" "))
        if len(self.words) > KNOWN_WORDS:  # most words never come again; those that do are taken over from the older ones
            self.older, self.words = self.words, {}
        new = set(chain.from_iterable(split)).difference(self.words)
        self.words.update([(word, self.older[word]) for word in new if word in self.older])
        self._learn(new.difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of piece ids; the first mark is not part of it."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<i4").tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def encode_pieces(docs: DataFrame, model_path: str, keep: Column) -> DataFrame:
    """Per row ``doc`` (what ``keep`` names), its ``piece_ids``, and ``decoded``, the text made from them again.

    Null text gives null ids and null text; empty text gives no ids. Decoding restores every text, except
    that the mark itself comes back as a space. Rows stand alone.
    """
    with open(model_path, "rb") as f:
        proto = f.read()

    def encode(batches):
        model = _model(proto)
        for batch in (part for whole in batches for part in slices(whole, STEP)):
            texts = batch.column("text").to_pylist()
            ids = model.encode([t or "" for t in texts])
            null = np.array([t is None for t in texts] + [False])
            ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32), mask=null)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))
            decoded = pa.array([None if t is None else model.decode(x) for t, x in zip(texts, ids)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), lists, decoded], ["doc", "piece_ids", "decoded"])

    rows = docs.select(keep.alias("doc"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, encode, f"doc {kind}, piece_ids array<int>, decoded string")


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: its piece ids, how many, and the text they give."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_pieces(docs, model_file(), F.struct("doc_id")).select(
        "doc.doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids", "decoded"
    )
