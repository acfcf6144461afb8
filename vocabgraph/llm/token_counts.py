"""Token counts from distinct pre-tokens.

Documents become frequencies of pre-tokens. Pre-tokens that several documents of a batch
share are counted in the task, once. The rest, the long tail of rare words, are sent to one
place per pre-token, where its pieces are counted once and joined to the frequencies of all
documents that hold it. Only sums travel back; ids are made for distinct pre-tokens, never for
a document. Frequent words never travel, so none can pile up in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import text_of
from vocabgraph.llm.pretokens import encoder

#: Texts whose pre-tokens are compared at a time.
BATCH_TEXTS = 2000


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer`` is the text of a tokenizer file. Counts are those of the library's defaults
    without added special tokens. Null texts are empty and count 0; repeated rows and null ids
    come back as they came in; other columns are ignored.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tool = encoder(tokenizer)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                counts = [Counter(tool.pieces(t)) for t in part.column("text").to_pylist()]
                spread: Counter = Counter()
                for c in counts:
                    spread.update(c.keys())
                known = tool.learn({p for p, n in spread.items() if n > 1})
                rows, pieces, numbers, sums = [], [], [], []
                for i, c in enumerate(counts):
                    total = 0
                    for piece, n in c.items():
                        ids = known.get(piece)
                        if ids is None:
                            rows.append(row + i)
                            pieces.append(piece)
                            numbers.append(n)
                        else:
                            total += n * (len(ids) // 4)
                    sums.append(total)
                whole = np.arange(row, row + len(counts))
                row += len(counts)
                none = pa.nulls(len(rows), pa.int64())
                yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(pieces, pa.string()),
                                       pa.array(numbers, pa.int64()), none, none], names=["row", "piece", "n", "id", "bytes"])
                yield pa.record_batch([pa.array(whole), pa.nulls(len(whole), pa.string()), pa.array(sums, pa.int64()),
                                       part.column("id"), part.column("bytes")], names=["row", "piece", "n", "id", "bytes"])

    def pieces_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(tokenizer)
        for batch in batches:
            piece = batch.column("piece").dictionary_encode()
            tokens = np.array([len(x) // 4 for x in tool.encode(piece.dictionary.to_pylist())] + [1], np.int64)
            place = piece.indices.fill_null(len(tokens) - 1).to_numpy(zero_copy_only=False)
            total = pa.array(batch.column("n").to_numpy() * tokens[place])
            yield pa.record_batch([batch.column("row"), total, batch.column("id"), batch.column("bytes")],
                                  names=["row", "n", "id", "bytes"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")).withColumn(
        "bytes", F.octet_length("text").cast("long"))
    found = texts.mapInArrow(frequencies, "row long, piece string, n long, id long, bytes long")
    # Rows without a piece hold what is counted already; they go anywhere.
    placed = found.repartition(F.col("piece"), F.when(F.col("piece").isNull(), F.col("row")))
    joined = placed.sortWithinPartitions("piece").mapInArrow(pieces_joined, "row long, n long, id long, bytes long")
    return joined.groupBy("row").agg(F.sum("n").alias("n_tokens"), F.max("id").alias(id_col), F.max("bytes").alias(
        "n_bytes")).select(id_col, "n_bytes", "n_tokens")
