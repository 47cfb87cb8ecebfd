"""Pipeline stages that turn raw applications into the features of a model.

Whatever a stage learns is a small JSON parameter of its model, so ``PipelineModel.save`` and ``load``
carry it. Every transform is a projection: it starts no job, works on streams, and treats a row the same
in any batch.
"""

from dataclasses import astuple
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from riskframe.functions.numbers import parse_decimal
from riskframe.operators import imputation, loan_features
from riskframe.operators.imputation import FillValues
from riskframe.schemas import LABEL, LOAN_FEATURES


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Takes its parameters as keywords and saves them as JSON."""

    _defaults: dict[str, Any] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**params)


def declare_param(name: str, meaning: str) -> Param:
    """Declare a parameter of a ``Stage``."""
    return Param(Params._dummy(), name, meaning)


class _HasExtraColumns(Stage):
    headers = declare_param(
        "headers", "the headers of the columns beyond those of every application"
    )
    _defaults = {"headers": []}

    def headers_by_name(self) -> dict[str, str]:
        """A header may be any text, so tables and models call these columns further_0, further_1 and so on."""
        return {
            f"further_{place}": header
            for place, header in enumerate(self.getOrDefault(self.headers))
        }


class FurtherColumnsModel(_HasExtraColumns, Model):
    """Remembers a model's further columns, and reads the numeric ones from their text."""

    numbers = declare_param(
        "numbers",
        "the names of the further columns that are numeric; the others are categories",
    )
    _defaults = {"headers": [], "numbers": []}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        texts = [
            name
            for name, kind in dataset.dtypes
            if kind == "string" and name in self.getOrDefault(self.numbers)
        ]
        return dataset.withColumns({name: parse_decimal(col(name)) for name in texts})


class FurtherColumns(_HasExtraColumns, Estimator):
    """Learns which further columns of text are numeric: those whose non-missing values are all numbers."""

    def _fit(self, dataset: DataFrame) -> FurtherColumnsModel:
        names = list(self.headers_by_name())
        words = (
            count_if(col(name).isNotNull() & parse_decimal(col(name)).isNull())
            for name in names
        )
        word_counts = dataset.agg(*words).first() if names else ()
        numbers = [
            name for name, count in zip(names, word_counts, strict=True) if not count
        ]
        return FurtherColumnsModel(
            headers=self.getOrDefault(self.headers), numbers=numbers
        )


class SmartImputerModel(Stage, Model):
    """Adds the missing-value flags and the telephone flag, then fills. Needs no label."""

    fills = declare_param(
        "fills", "column name and the overall, class 0 and class 1 value of each fill"
    )
    fill = declare_param("fill", "whether to fill the gaps as well as flag them")
    _defaults = {"fill": True}

    def learned_fills(self) -> list[FillValues]:
        """The must-impute columns and their values."""
        if not self.isDefined(self.fills):
            raise ValueError("The imputer has not been fitted.")
        return [FillValues(*values) for values in self.getOrDefault(self.fills)]

    def flagged_columns(self) -> list[str]:
        """The columns that get a missing-value flag."""
        return [fill.column_name for fill in self.learned_fills()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = imputation.cast_numeric_to_double(dataset, LOAN_FEATURES)
        flagged = imputation.add_telephone_flag(
            imputation.add_missing_flags(rows, self.flagged_columns())
        )
        return (
            imputation.fill_missing(flagged, self.learned_fills())
            if self.getOrDefault(self.fill)
            else flagged
        )


class SmartImputer(Stage, Estimator, HasInputCols, HasLabelCol):
    """Learns which of ``inputCols`` have informative gaps, and their medians or modes."""

    fill = declare_param("fill", "whether to fill the gaps as well as flag them")
    _defaults = {"inputCols": list(LOAN_FEATURES), "labelCol": LABEL, "fill": True}

    def _fit(self, dataset: DataFrame) -> SmartImputerModel:
        columns = [name for name in self.getInputCols() if name in dataset.columns]
        fills = imputation.fit_fill_values(
            dataset, columns, self.getLabelCol(), flag_only=["telephone"]
        )
        return SmartImputerModel(
            fills=[astuple(fill) for fill in fills], fill=self.getOrDefault(self.fill)
        )


class DerivedFeatures(Stage, Transformer):
    """Durations in months, the regrouped installment plan and the loan ratios. Learns nothing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.transform(loan_features.add_duration_ordinals)
            .transform(loan_features.regroup_installment_plan)
            .transform(loan_features.add_loan_ratios)
        )


class InteractionsModel(Stage, Model):
    """Adds the foreign-worker flag, its product with each learned job, and the crossed categories."""

    jobs = declare_param("jobs", "the job levels that get a column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        with_jobs = loan_features.add_job_interactions(
            dataset, self.getOrDefault(self.jobs)
        )
        return loan_features.add_categorical_crosses(with_jobs)


class Interactions(Stage, Estimator):
    """Learns the job levels of the optional interaction features. Each becomes a column, however rare it is."""

    def _fit(self, dataset: DataFrame) -> InteractionsModel:
        jobs = (
            dataset.select("job").dropna().distinct().collect()
            if "job" in dataset.columns
            else []
        )
        return InteractionsModel(jobs=sorted(job for (job,) in jobs))
