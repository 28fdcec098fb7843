"""Token counts of texts under a unigram model, shared over equal prefixes."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.raw import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank

# A word with the blank before it, or the white space between words.
PRE_TOKEN = re.compile(r" ?\S+|\s+?(?= ?\S)|\s+")

# Trie nodes that a task keeps, and the longest pre-token that it stores.
MAX_NODES = 600_000
MAX_STORED = 64


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log-probabilities.

    A vocabulary made by merging lists its pieces by falling frequency and
    has no probabilities. They are taken from Zipf's law over these ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [model.id_to_piece(i) for i in range(len(model))
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=lambda piece: -model.get_score(model.piece_to_id(piece)))
    total = sum(1 / rank for rank in range(1, len(plain) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(plain, 1)}


class PieceTrie(dict):
    """Token counts of words and runs of white space, from a trie of pre-tokens with the best cut of each prefix.

    A node is a prefix. It holds the score of the most probable way to cut
    the prefix into pieces, and the number of tokens of that cut; the shorter
    cut wins a tie. Both depend on the prefix alone, so pre-tokens that begin
    alike share the work, and the last node of a pre-token has its count.
    Characters that are no piece become one token per UTF-8 byte.
    """

    def __init__(self, scores: Mapping[str, float]):
        # Every ending of a piece, with the score of those that are pieces.
        self.endings: dict[str, float | None] = {piece[i:]: None for piece in scores for i in range(len(piece))}
        self.endings.update(scores)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.children: dict[tuple[int, str], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]

    def _extend(self, text: str, first: int, path: list[tuple[float, int]]) -> None:
        """Adds the best cuts of text[:first] and all longer beginnings to `path`, where path[i] is that of text[:i]."""
        endings = self.endings
        for end in range(first, len(text) + 1):
            start = end - 1
            char = text[start]
            gain = endings.get(char)
            score, tokens = path[start]
            if gain is None:
                best, fewest = score + self.unknown, tokens + len(char.encode("utf-8", "surrogatepass"))
            else:
                best, fewest = score + gain, tokens + 1
            if char in endings:
                while start:
                    start -= 1
                    piece = text[start:end]
                    if piece not in endings:
                        break
                    gain = endings[piece]
                    if gain is not None:
                        score, tokens = path[start]
                        score += gain
                        if score > best or score == best and tokens + 1 < fewest:
                            best, fewest = score, tokens + 1
            path.append((best, fewest))

    def __missing__(self, word: str) -> int:
        """Tokens of a pre-token, read off its last node."""
        text, path = word.replace(" ", SPACE), [self.best[0]]
        if len(word) > MAX_STORED:
            self._extend(text, 1, path)
            return path[-1][1]
        children, best, node = self.children, self.best, 0
        for char in text:
            child = children.get((node, char))
            if child is None:
                break
            path.append(best[child])
            node = child
        known = len(path)
        self._extend(text, known, path)
        # Nothing can follow a node that is new, so the rest of the path is new as well.
        for char in text[known - 1:]:
            children[node, char] = node = len(best)
            best.append(path[known])
            known += 1
        self[word] = path[-1][1]
        return path[-1][1]

    def count_text(self, text: str) -> int:
        """Tokens of a whole text, which begins as if behind a blank. White space counts."""
        if len(self.best) > MAX_NODES:
            self.forget()
        return sum(map(self.__getitem__, PRE_TOKEN.findall(" " + text))) if text else 0


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """doc_id and n_tokens for every row of `docs` (doc_id, text).

    Texts stay where they are read: every task keeps a trie of the distinct
    pre-tokens that it has met and starts a new one when it is full. NULL and
    empty texts have 0 tokens. Repeated rows are counted each. An empty table
    gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(scores)
        for batch in batches:
            tokens = [trie.count_text(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document.

    `model` is the path of a SentencePiece vocabulary, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, source_dir, "documents"), piece_scores(path))
