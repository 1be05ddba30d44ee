"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a word into the pieces with the best total score.  An
Aho-Corasick automaton finds every vocabulary piece inside the word in one
pass, and dynamic programming keeps, for each position, only the best score and
its piece count.  Ties follow the tokenizer's rule: of equal scores, the piece
that starts first wins.  A character that no piece covers scores ten below the
worst piece, and neighbours of that kind count as one unknown token.

Words are separated by white space and begin with the mark ``\\u2581``, which also
starts a new word where a text holds it; equal words are counted once per task.

Defined cases: null and blank texts have no tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

MARK = "▁"
UNKNOWN = -10.0
MEMO_WORDS = 1_000_000
WORD = regex.compile(r"\P{White_Space}+")


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with scores from their ranks.

    Piece number r gets the log probability that Zipf's law gives it, up to a
    constant: -log(r + 1).  Control and byte pieces stay out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    real = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank + 1) - 1) for rank, i in enumerate(real, 1)]


class PieceCounter:
    """Counts the pieces of single words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) + UNKNOWN
        self.known: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        count = self.known.get(word)
        if count is None:
            if len(self.known) >= MEMO_WORDS:
                self.known.clear()
            count = self.known[word] = sum(self._best(MARK + part) for part in word.removeprefix(MARK).split(MARK))
        return count

    def _best(self, text: str) -> int:
        # best[i]: score, pieces and whether the last one is unknown, up to i
        best: list[tuple[float, int, bool] | None] = [(0.0, 0, False)] + [None] * len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, found in self.pieces.iter(text):
            ending[end].append(found)
        for end, found in enumerate(ending):
            top = None
            for size, score in sorted(found, reverse=True):
                before = best[end + 1 - size]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not found or found and min(found)[0] > 1:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best[end + 1] = top
        return best[-1][1]


def _count_batches(vocabulary: list[tuple[str, float]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            words = (WORD.findall(t.as_py() or "") for t in batch.column(1))
            counts = [(len(w), sum(map(counter.of_word, w))) for w in words]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_tokens"])

    return run


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words`` and ``n_tokens`` of every document."""
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(_count_batches(vocabulary), f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def corpus_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
