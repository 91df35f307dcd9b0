"""Token counts of texts under a byte-pair-encoding model, without producing tokens.

Merging starts from single characters and always joins the adjacent pair of the
best rank, the leftmost first. Pairs wait in a heap and symbols form a linked
list, so a run of n characters takes O(n log n). Every merge removes one symbol:
the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Counts of distinct runs of characters that a task remembers.
REMEMBERED = 1 << 20


class PieceCounter(dict):
    """Symbols left of a run of characters after all merges, remembered by run."""

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = range(pieces.vocab_size())
        usable = [i for i in known if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.rank = {pieces.id_to_piece(i): -pieces.get_score(i) for i in usable}
        if any("▁" in piece.strip("▁") or piece.endswith("▁") and piece.strip("▁") for piece in self.rank):
            raise ValueError("the model has pieces that go on after a space")
        # No merge reaches over these, so texts can be cut around them.
        inside = set("".join(self.rank))
        alone = "".join(c for c in "\n\t\r" if c not in inside)
        self.runs = re.compile(f"▁*[^▁{alone}]+|▁+" + (f"|[{alone}]" if alone else "")).findall

    def tokens(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.runs("▁" + text.replace(" ", "▁"))))

    def __missing__(self, run: str) -> int:
        count = self[run] = self.merged(run)
        return count

    def merged(self, run: str) -> int:
        rank = self.rank
        size = len(run)
        # A character outside the vocabulary is spelled as its bytes.
        count = sum(1 if c in rank else len(c.encode()) for c in run)
        end = list(range(1, size + 1))  # of the symbol that starts here; 0 once merged into another
        before = list(range(-1, size))  # start of the symbol to the left
        waiting = [(rank[pair], i, i + 2) for i in range(size - 1) if (pair := run[i : i + 2]) in rank]
        heapify(waiting)
        while waiting:
            _, left, stop = heappop(waiting)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two has changed since
            end[left], end[right] = stop, 0
            count -= 1
            if stop < size:
                before[stop] = left
                if (pair := run[left : end[stop]]) in rank:
                    heappush(waiting, (rank[pair], left, end[stop]))
            first = before[left]
            if first >= 0 and (pair := run[first:stop]) in rank:
                heappush(waiting, (rank[pair], first, stop))
        return count


def count_tokens(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Begin, end and other special tokens are not added. Null texts count as
    empty and have no tokens; repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            tokens = [counter.tokens(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    from seriescast.llm.vocabulary import read_model

    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_model(model_path))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
