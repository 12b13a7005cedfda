"""Pipeline stages for the feature presets and model chains.

Each stage is a thin ``pyspark.ml`` Transformer/Estimator around built-in
column expressions (no Python UDF), persistable with the standard ML
writers so a fitted feature-and-model chain saves and reloads as one
``PipelineModel``. Estimators learn only small summaries (category lists,
means and deviations) in one aggregation.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions import columns as C


def _fit_rows(df: DataFrame, condition: str | None) -> DataFrame:
    return df.filter(F.expr(condition)) if condition else df


class HasFitFilter(Params):
    fitFilter = Param(Params._dummy(), "fitFilter",
                      "SQL predicate choosing the rows an estimator learns from "
                      "(e.g. \"split = 'train'\"); empty for all rows",
                      typeConverter=TypeConverters.toString)

    def getFitFilter(self) -> str:
        return self.getOrDefault(self.fitFilter)


class CyclicEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """``<c>_sin``/``<c>_cos`` of 2*pi*x/period for each column; optionally drop sources."""

    columns = Param(Params._dummy(), "columns", "columns to encode",
                    typeConverter=TypeConverters.toListString)
    periods = Param(Params._dummy(), "periods", "cycle length per column",
                    typeConverter=TypeConverters.toListFloat)
    dropSource = Param(Params._dummy(), "dropSource", "drop the encoded columns",
                       typeConverter=TypeConverters.toBoolean)
    keepColumns = Param(Params._dummy(), "keepColumns", "source columns never dropped",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None, periods=None, dropSource=False, keepColumns=None):
        super().__init__()
        self._setDefault(dropSource=False, keepColumns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.columns)
        periods = self.getOrDefault(self.periods)
        new = {}
        for c, p in zip(cols, periods):
            s, co = C.cyclic_pair(c, p)
            new[f"{c}_sin"], new[f"{c}_cos"] = s, co
        out = df.withColumns(new)
        if self.getOrDefault(self.dropSource):
            keep = set(self.getOrDefault(self.keepColumns))
            out = out.drop(*[c for c in cols if c not in keep])
        return out


class DaylightPeriod(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Daylight period of the hour: code 1-4 from ``hr``, or a label from hr_sin/hr_cos."""

    fromCyclic = Param(Params._dummy(), "fromCyclic",
                       "derive a label from period-24 sine/cosine instead of a code from hr",
                       typeConverter=TypeConverters.toBoolean)
    outputColumn = Param(Params._dummy(), "outputColumn", "output column",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, fromCyclic=False, outputColumn="daylight_period"):
        super().__init__()
        self._setDefault(fromCyclic=False, outputColumn="daylight_period")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputColumn)
        if self.getOrDefault(self.fromCyclic):
            return df.withColumn(out, C.daylight_label(C.hour_from_cyclic("hr_sin", "hr_cos")))
        return df.withColumn(out, C.daylight_period("hr"))


class RushHourFlag(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    hours = Param(Params._dummy(), "hours", "rush hours", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, hours=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("rush_hour", C.in_hours_flag("hr", self.getOrDefault(self.hours)))


class WeatherSums(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """temp_hum, temp_windspeed, hum_windspeed as pairwise sums."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            "temp_hum": F.col("temp") + F.col("hum"),
            "temp_windspeed": F.col("temp") + F.col("windspeed"),
            "hum_windspeed": F.col("hum") + F.col("windspeed"),
        })


class Log1pReplace(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace a column by ``<c>_log`` = ln(1 + x), null out of domain."""

    @keyword_only
    def __init__(self, inputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getInputCol()
        return df.withColumn(f"{c}_log", C.log1p_or_null(c)).drop(c)


class ColumnDropper(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    columns = Param(Params._dummy(), "columns", "columns to drop when present",
                    typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.getOrDefault(self.columns) if c in df.columns])


class ExpM1(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """exp(x) - 1: turns a log1p-scale prediction back into rentals."""

    @keyword_only
    def __init__(self, inputCol="prediction", outputCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), F.expm1(F.col(self.getInputCol())))


class OneHotDropFirst(Estimator, HasInputCol, HasFitFilter, DefaultParamsReadable,
                      DefaultParamsWritable):
    """Indicator columns for each learned category but the smallest.

    Categories are the distinct non-null values among the fit rows, sorted by
    their native type; ``<c>_<value>`` is 1.0 when the row holds the value.
    The source column is dropped. Unseen values fail the job unless
    ``handleUnseen='zero'``; null gives all zeros.
    """

    handleUnseen = Param(Params._dummy(), "handleUnseen", "'error' or 'zero'",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, handleUnseen="error", fitFilter=""):
        super().__init__()
        self._setDefault(handleUnseen="error", fitFilter="")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneHotDropFirstModel":
        c = self.getInputCol()
        values = (_fit_rows(df, self.getFitFilter()).select(c).filter(F.col(c).isNotNull())
                  .distinct().collect())
        cats = sorted(v[0] for v in values)
        return OneHotDropFirstModel(inputCol=c, categories=[str(v) for v in cats],
                                    handleUnseen=self.getOrDefault(self.handleUnseen))


class OneHotDropFirstModel(Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "learned categories, sorted",
                       typeConverter=TypeConverters.toListString)
    handleUnseen = Param(Params._dummy(), "handleUnseen", "'error' or 'zero'",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, categories=None, handleUnseen="error"):
        super().__init__()
        self._setDefault(handleUnseen="error")
        self._set(**self._input_kwargs)

    def outputColumns(self) -> list[str]:
        c = self.getInputCol()
        return [f"{c}_{v}" for v in self.getOrDefault(self.categories)[1:]]

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getInputCol()
        cats = self.getOrDefault(self.categories)
        text = F.col(c).cast("string")
        unseen = text.isNotNull() & ~text.isin(cats)
        fail = self.getOrDefault(self.handleUnseen) == "error"
        ind = {}
        for v in cats[1:]:
            e = F.when(text == v, 1.0).otherwise(0.0)
            if fail:
                # The check lives inside the kept columns so it cannot be pruned.
                e = F.when(unseen, F.raise_error(F.concat(F.lit(f"unseen {c} value: "), text))
                           .cast("double")).otherwise(e)
            ind[f"{c}_{v}"] = e
        out = df
        if fail and not ind:
            out = out.filter(F.when(unseen, F.raise_error(F.lit(f"unseen {c} value"))
                                    .cast("boolean")).otherwise(F.lit(True)))
        return out.withColumns(ind).drop(c)


class Standardizer(Estimator, HasInputCols, HasFitFilter, DefaultParamsReadable,
                   DefaultParamsWritable):
    """(x - mean) / population std per column, learned from the fit rows.

    A column with zero deviation is only centred. Nulls stay null.
    """

    @keyword_only
    def __init__(self, inputCols=None, fitFilter=""):
        super().__init__()
        self._setDefault(fitFilter="")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        rows = _fit_rows(df, self.getFitFilter())
        stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                         *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                           for i, c in enumerate(cols)]).first()
        means = [float(stats[f"m{i}"] or 0.0) for i in range(len(cols))]
        stds = [float(stats[f"s{i}"] or 0.0) for i in range(len(cols))]
        return StandardizerModel(inputCols=cols, means=means, stds=stds)


class StandardizerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population deviations",
                 typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means),
                           self.getOrDefault(self.stds)):
            centred = F.col(c).cast("double") - F.lit(m)
            new[c] = centred / F.lit(s) if s > 0 else centred
        return df.withColumns(new)
