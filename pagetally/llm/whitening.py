"""Whitening vectors by their own covariance, with MLlib's distributed block matrices.

Vectors become whole numbers first, so that counts, sums and deviations are exact.  The
centred rows form a block matrix.  Its transpose times itself is the scatter matrix, whose
eigenvectors are found locally (it is as wide as a vector, whatever the number of rows).  A
second product projects all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.storage import stored

BLOCK_ROWS = 1024
BLOCKS_IN_TASK = 16
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_parts(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """(vec_id, parts): floor(scale * component) + shift of every usable vector, as long.

    Leaves out vectors that are null or hold null or non-finite components, or one whose
    whole number does not fit into 62 bits.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(2**62 // scale))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("parts"))
        .where(F.col("parts").isNotNull() & F.forall("parts", fits))
        .select(
            "vec_id",
            F.transform("parts", lambda x: F.floor(x * scale).cast("long") + shift).alias("parts"),
        )
    )


def commonest_length(vectors: DataFrame) -> int:
    """The length that most vectors have, the larger one if two are as common; 0 without any."""
    lengths = vectors.groupBy(F.size("parts").alias("length")).agg(F.count("*").alias("n"))
    top = lengths.where("length > 0").orderBy(F.desc("n"), F.desc("length")).first()
    return top["length"] if top else 0


def with_row_index(rows: DataFrame, label: str) -> DataFrame:
    """The rows, stored, with an index that counts them from 0 without gaps."""
    number = F.monotonically_increasing_id()
    rows = stored(
        rows.withColumns({"part": F.shiftright(number, 33), "line": number.bitwiseAND(F.lit((1 << 33) - 1))}), label
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the rows, so the window and the broadcast stay small.
    starts = rows.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    return rows.join(F.broadcast(starts), "part").withColumn("index", F.col("start") + F.col("line")).drop(
        "part", "line", "start"
    )


def centred_rows(n: int, sums: list[int]):
    """A column function of whole parts: the row less the mean, and its exact deviation.

    The deviation is the sum of (n * part - sum)^2, null where it leaves 64 bits.
    """
    safe = (2**62 - max(map(abs, sums), default=0)) // n

    def centre(column: pa.Array) -> pa.Array:
        parts = column.flatten().to_numpy().reshape(-1, len(sums))
        kind = np.int64 if not parts.size or np.abs(parts).max() < safe else object
        gaps = n * parts.astype(kind) - np.array(sums, kind)
        size = (gaps.astype(float) ** 2).sum(axis=1)
        # Close to the limit, doubles cannot tell which side a deviation is on.
        near = size > 2.0**62
        exact = [sum(int(y) ** 2 for y in x) for x in gaps[near]]
        deviation = np.zeros(len(gaps), np.int64)
        deviation[~near] = (gaps[~near] * gaps[~near]).sum(axis=1)
        deviation[near] = [x if x < 2**63 else -1 for x in exact]
        return pa.StructArray.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array((gaps / n).astype(float).ravel()), len(sums)).cast(
                    pa.list_(pa.float64())
                ),
                pa.array(deviation, mask=deviation < 0),
            ],
            names=["centred", "deviation"],
        )

    return F.arrow_udf(centre, "centred array<double>, deviation long")


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix itself.

    All row blocks meet in one block of the result, so their products are first summed in
    groups: without these, MLlib would send every block to one task.
    """
    groups = -(-matrix.numRowBlocks // BLOCKS_IN_TASK)
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, unit eigenvectors as columns and shares of the trace, largest first.

    Eigenvalues that are 0 but for rounding are returned as 0.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = np.trace(covariance)
    values = np.where(values > trace * 1e-13, values, 0.0)
    return values, vectors, values / trace if trace > 0 else np.zeros(len(values))


def whitened_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Each vector on the main axes of the table's covariance, scaled to variance 1 on each.

    vectors has vec_id and embedding, whose components become floor(scale * component) +
    shift.  Returns a row for each vector and component, numbered from 1 by falling variance:
    the number n of vectors, the vector's exact deviation from the mean, its whitened value,
    the share of the variance that the component explains, and the largest difference
    between the whitened values' covariance and the identity.

    Vectors that are null or hold null or non-finite components are left out, and so are
    those of another length than most.  Equal rows and ids each count.  On a component without
    variance the whitened value is null; such components don't count in the difference.
    """
    spark = vectors.sparkSession
    known = whole_parts(vectors, scale, shift)
    width = commonest_length(known)
    if not width:
        return spark.createDataFrame([], WHITENED)
    rows = with_row_index(known.where(F.size("parts") == width), "whole-vectors")
    part = lambda i: F.sum(F.get("parts", i).cast("decimal(38,0)"))
    n, *sums = rows.agg(F.count("*"), *[part(i) for i in range(width)]).first()
    rows = stored(
        rows.select("index", "vec_id", centred_rows(n, [int(x) for x in sums])("parts").alias("row")).select(
            "index", "vec_id", "row.*"
        ),
        "centred-vectors",
    )
    table = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("centred").alias("vector")), "vector")
    # Four products read the blocks, and putting them together costs more than any of these.
    matrix = IndexedRowMatrix(table, n, width).toBlockMatrix(BLOCK_ROWS, width).persist(StorageLevel.MEMORY_AND_DISK)
    values, axes, shares = principal_axes(scatter(matrix) / n, components)
    varied = int((values > 0).sum())
    facts = [(i + 1, float(x)) for i, x in enumerate(shares)]
    if not varied:
        projected, error = None, None
    else:
        weights = axes[:, :varied] / np.sqrt(values[:varied])
        block = ((0, 0), DenseMatrix(width, varied, weights.ravel(order="F")))
        whitening = BlockMatrix(spark.sparkContext.parallelize([block], 1), width, varied, width, varied)
        product = matrix.multiply(whitening)
        error = float(np.abs(scatter(product) / n - np.eye(varied)).max())
        projected = product.blocks.flatMap(
            lambda x: ((x[0][0] * BLOCK_ROWS + i, row.tolist()) for i, row in enumerate(x[1].toArray()))
        ).toDF("index long, whitened array<double>")
    found = rows.select("index", "vec_id", "deviation")
    if projected is None:
        found = found.withColumn("whitened", F.array().cast("array<double>"))
    else:
        found = found.join(projected, "index")
    listed = F.array(*[F.struct(F.lit(i).alias("component"), F.lit(x).alias("explained")) for i, x in facts])
    return found.select("*", F.explode(listed).alias("fact")).select(
        "vec_id",
        "fact.component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("fact.component") - 1).alias("whitened"),
        "fact.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
