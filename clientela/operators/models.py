"""Spark ML pipelines whose fitted preprocessing travels with the model.

Scaling and text coding are fitted on the training part with aggregates and
frozen into ``SQLTransformer`` stages, so the saved ``PipelineModel`` holds
the scaler (or encoder), the feature names and the estimator together and
scoring needs nothing else.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import checkpoint_dir, input_state, reliable_checkpoint
from .preparation import attach_weights, balanced_weights
from .ranking import row_hash

MODEL_DIR_CONF = "clientela.model.dir"
SCALED_PREFIX = "__scaled__"
CODED_PREFIX = "__f_"


COMPLETE = ".complete"

#: Bytes that tree training keeps of a row, besides four for each tree of a forest.
ROW_BYTES = 300
#: Bytes of training rows that one task should hold at most, and from which all cores are worth using.
TASK_BYTES, SHARED_BYTES = 256 << 20, 64 << 20
#: Training rows from which a forest trains on counted rows, and rows at most that stand for equal ones.
COUNTED_FROM, COPIES = 1_000_000, 8


def model_root(spark: SparkSession) -> str:
    """Folder for saved models: ``clientela.model.dir``, else a folder inside the shared checkpoint folder."""
    configured = spark.conf.get(MODEL_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/clientela-models"


def model_path(spark: SparkSession, name: str, source: str) -> str:
    """Location of model ``name`` trained on the data in ``source``, a folder and its parameters (``folder|...``).

    The location changes when files in the folder do, so a model is never reused for other data.
    """
    source = f"{source}|{input_state(spark, source.split('|')[0])}"
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return f"{model_root(spark)}/{name}-{tag}"


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether the model at ``path`` was saved to the end."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + COMPLETE)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v)) + "D"


def fixed_scaler(columns: list[str], means: list, stds: list) -> SQLTransformer:
    """A stage adding ``__scaled__<col>`` = (coalesce(col, 0) - mean) / std, or minus mean only where std is 0."""
    exprs = []
    for c, m, s in zip(columns, means, stds):
        m = 0.0 if m is None else m
        base = f"(COALESCE(CAST({_q(c)} AS DOUBLE), 0D) - {_lit(m)})"
        e = base if not s else f"{base} / {_lit(s)}"
        exprs.append(f"{e} AS {_q(SCALED_PREFIX + c)}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fit_scaler_stats(train: DataFrame, columns: list[str]) -> tuple[list, list]:
    """Training means and population standard deviations of ``columns`` (NULL as 0), in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    return [row[f"m{i}"] for i in range(len(columns))], [row[f"s{i}"] for i in range(len(columns))]


def scaled_forest_pipeline(train: DataFrame, columns: list[str], estimator) -> Pipeline:
    """Scaler fitted on ``train`` + assembler of the scaled columns + ``estimator`` (reading ``features``)."""
    means, stds = fit_scaler_stats(train, columns)
    return Pipeline(stages=[
        fixed_scaler(columns, means, stds),
        VectorAssembler(inputCols=[SCALED_PREFIX + c for c in columns], outputCol="features", handleInvalid="keep"),
        estimator,
    ])


def tree_partitions(rows: int, trees: int, now: int, cores: int) -> int:
    """Partitions for training a forest of ``trees`` trees on ``rows`` rows that lie in ``now`` partitions.

    Every partition sends statistics of every tree node, so more partitions than cores only add work, unless
    one would hold too many rows.
    """
    size = rows * (ROW_BYTES + 4 * trees)
    least = max(-(-size // TASK_BYTES), cores if size > SHARED_BYTES else 1)
    return now if least <= now <= 2 * cores else max(least, cores)


def spread_for_trees(train: DataFrame, trees: int = 1) -> DataFrame:
    """The stored rows ``train``, dealt evenly over as many partitions as training trees on them needs."""
    now = train.rdd.getNumPartitions()
    wanted = tree_partitions(train.count(), trees, now, train.sparkSession.sparkContext.defaultParallelism)
    # The order of the rows decides which of them a tree draws, so it is fixed and stored.
    return train if wanted == now else reliable_checkpoint(train.repartition(wanted).sortWithinPartitions(row_hash(train)))


def feature_bins(data: DataFrame, columns: list[str], outputs: list[str], bins: int = 32) -> Bucketizer:
    """A stage numbering the values of each column by up to ``bins`` ranges, of about as many rows each where values differ."""
    found = data.approxQuantile(columns, [i / (4 * bins) for i in range(1, 4 * bins)], 0.001)
    splits = []
    for values in found:
        edges = sorted(set(values)) or [0.0]
        step = -(-len(edges) // (bins - 1))  # columns of few values keep the bounds among their rare ones
        splits.append([float("-inf"), *edges[step - 1::step], float("inf")])
    return Bucketizer(splitsArray=splits, inputCols=columns, outputCols=outputs, handleInvalid="keep")


def counted_rows(data: DataFrame, columns: list[str], weight: str, copies: int = COPIES) -> DataFrame:
    """Rows that are equal in ``columns`` as ``copies`` rows at most, which share their summed ``weight``."""
    totals = data.groupBy(*columns).agg(F.sum(weight).alias("_total"), F.least(F.count(F.lit(1)), F.lit(copies)).alias("_parts"))
    return totals.select(
        *columns, (F.col("_total") / F.col("_parts")).alias(weight), F.explode(F.sequence(F.lit(1), F.col("_parts"))).alias("_part")
    ).drop("_part")


def fit_balanced_forest(train: DataFrame, columns: list[str], forest, counted_from: int = COUNTED_FROM) -> PipelineModel:
    """Fit ``forest`` on the scaled ``columns`` of the stored rows ``train``, with weights that balance its classes.

    Trees tell at most 32 ranges of a feature apart.  From ``counted_from`` rows on, the ranges are
    fixed first and equal rows are counted, so the time for the trees depends on how many
    different rows there are.  Every row keeps its weight.
    """
    trees, label, weight = forest.getNumTrees(), forest.getLabelCol(), forest.getWeightCol()
    few = train.count() < counted_from
    if few:
        train = spread_for_trees(train, trees)
    weighted = attach_weights(train, balanced_weights(train, label), label, weight)
    if few:
        return scaled_forest_pipeline(train, columns, forest).fit(weighted)
    scaler = fixed_scaler(columns, *fit_scaler_stats(train, columns))
    scaled, binned = scaler.transform(weighted), [CODED_PREFIX + c for c in columns]
    bins = feature_bins(scaled, [SCALED_PREFIX + c for c in columns], binned)
    counted = counted_rows(bins.transform(scaled), [*binned, label], weight)
    assembler = VectorAssembler(inputCols=binned, outputCol="features", handleInvalid="keep")
    model = forest.fit(assembler.transform(spread_for_trees(reliable_checkpoint(counted), trees)))
    return PipelineModel([scaler, bins, assembler, model])


def code_map_sql(column: str, values: list[str], out: str) -> str:
    """SQL giving each known value of ``column`` its position in ``values``; unseen values and NULL give 0."""
    if not values:
        return f"0 AS {_q(out)}"
    pairs = ", ".join(f"{_sql_str(v)}, {i}" for i, v in enumerate(values))
    return f"COALESCE(TRY_ELEMENT_AT(MAP({pairs}), CAST({_q(column)} AS STRING)), 0) AS {_q(out)}"


def _sql_str(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_names(model: PipelineModel) -> list[str]:
    """The model's input feature names, in vector order."""
    for st in model.stages:
        if isinstance(st, VectorAssembler):
            return [_strip_prefix(c) for c in st.getInputCols()]
    raise ValueError("pipeline has no VectorAssembler stage")


def _strip_prefix(name: str) -> str:
    for p in (SCALED_PREFIX, CODED_PREFIX):
        if name.startswith(p):
            return name[len(p):]
    return name


def positive_probability(col: str = "probability") -> F.Column:
    """Class-1 probability from an ML probability vector."""
    return vector_to_array(F.col(col))[1]


def save_model(model: PipelineModel, path: str) -> None:
    """Save ``model``; an empty marker beside it, written last, shows that it is complete."""
    model.write().overwrite().save(path)
    sc = SparkSession.active().sparkContext
    marker = sc._jvm.org.apache.hadoop.fs.Path(path + COMPLETE)
    marker.getFileSystem(sc._jsc.hadoopConfiguration()).create(marker, True).close()


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(position, feature, importance)``: impurity importances paired with feature names, highest first."""
    names = feature_names(model)
    est = model.stages[-1]
    vals = est.featureImportances.toArray().tolist()
    rows = sorted(zip(names, vals), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)], "position int, feature string, importance double"
    )
