"""Final pipeline stage before the trees: encode each feature as a number, with a distinct code per category level.

Levels of low-cardinality columns are stored as a model parameter and applied in a projection. Levels of
high-cardinality columns are stored in a lookup table, which is saved alongside the parameters and joined to the input.
"""

import math
from collections.abc import Collection

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    min_by,
    nanvl,
    sort_array,
    struct,
    when,
)

from riskframe.functions.columns import quoted_column, nulls_last_sort_key
from riskframe.ml.stages import Stage, declare_param
from riskframe.operators import encoding
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.operators.loan_features import DURATION_FIELDS
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.profiling import unpivot_columns
from riskframe.schemas import LABEL
from riskframe.session import set_codegen_method_limit
from riskframe.workspace import stage_as_parquet

FEATURE_VECTOR_COLUMN = "_features"

# MLlib trees accept neither null nor infinity. Numbers are clipped to a bound, and missing values get a sentinel
# far below it so that a single split can isolate them.
NUMBER_BOUND = 1e290
MISSING_NUMBER_SENTINEL = -1e300

# At every node, MLlib's search for the best categorical split takes time quadratic in the number of levels.
SET_SPLIT_LIMIT = 1024

# Maps each ordinal feature to the numeric column that defines its order.
ORDINAL_SOURCE_COLUMNS = {
    f"{prefix}_ordinal": f"{prefix}_months" for prefix in DURATION_FIELDS
}

_LEVEL_CODE_TYPE = "struct<level: string, code: int>"


def code_column_name(name: str) -> str:
    """Return the name of the encoder's output column for a categorical feature."""
    return f"{name}_code"


class TreeEncoderModel(Stage, Model):
    """Assembles ``FEATURE_VECTOR_COLUMN``, marking categorical features as nominal so that trees split them as sets.

    A level's code is its index in code point order, or in numeric order for an ordinal, with null last.
    Trees have no information about values unseen in training, so these map to the most frequent level, or to the
    nearest lower level for an ordinal.

    A feature with more than ``SET_SPLIT_LIMIT`` levels is ranked once by training default rate, instead of being
    re-sorted at every node. Each level gets a unique rank, and the trees treat the feature as numeric.
    """

    numbers = declare_param("numbers", "the names of the numeric features")
    ordinals = declare_param("ordinals", "the names of the ordered categories")
    categories = declare_param(
        "categories",
        "for each other category, its commonest code and whether null has one",
    )
    levels = declare_param(
        "levels",
        "each column's number of levels and, if it has few, the levels themselves",
    )
    inlineLimit = declare_param("inlineLimit", "the most levels that count as few")
    byRisk = declare_param(
        "byRisk",
        "for each category that is ordered by risk, the places of an unseen value and of null",
    )
    _defaults = {"byRisk": {}}

    # Lookup tables: levels by type ('string' or 'bigint') if that type has a high-cardinality column,
    # and default rate ranks under 'places'.
    tables: dict[str, DataFrame] = {}

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [*self.getOrDefault(self.numbers), *self.coded_names()]

    def coded_names(self) -> list[str]:
        """Return the names of the categorical features, both ordinal and nominal."""
        return [*self.getOrDefault(self.ordinals), *self.getOrDefault(self.categories)]

    def restricted_to(self, names: Collection[str]) -> "TreeEncoderModel":
        """Return a copy of the encoder restricted to the given features."""
        return self.copy()._set(
            numbers=[name for name in self.getOrDefault(self.numbers) if name in names],
            ordinals=[
                name for name in self.getOrDefault(self.ordinals) if name in names
            ],
            categories={
                name: stats
                for name, stats in self.getOrDefault(self.categories).items()
                if name in names
            },
        )

    def level_counts(self, prepared_df: DataFrame) -> DataFrame:
        """Return the code and row count for each non-null level of each categorical feature in ``prepared_df``."""
        level_code_structs = {
            name: struct(
                quoted_column(name), quoted_column(code_column_name(name))
            ).cast(_LEVEL_CODE_TYPE)
            for name in self.coded_names()
        }
        return (
            unpivot_columns(self._with_codes(prepared_df), level_code_structs)
            .filter(col("value.level").isNotNull())
            .groupBy(
                "column_name",
                col("value.level").alias("level_value"),
                col("value.code").alias("level_code"),
            )
            .agg(count("*").alias("row_count"))
        )

    def with_slots(self, prepared_df: DataFrame) -> DataFrame:
        """Add each categorical feature's code, or its default rate rank if the feature is in ``byRisk``."""
        set_codegen_method_limit(prepared_df.sparkSession)
        names = set(self.coded_names())
        fallback_ranks = {
            name: fallbacks
            for name, fallbacks in self.getOrDefault(self.byRisk).items()
            if name in names
        }
        encoded_df = self.restricted_to(names - fallback_ranks.keys())._with_codes(
            prepared_df
        )
        for name, (unseen_rank, null_rank) in fallback_ranks.items():
            ranks_df = (
                self.tables["places"]
                .filter(col("column_name") == name)
                .select("level", "place")
            )
            hot_keys = find_hot_keys(prepared_df.groupBy(name).count(), name)
            rank = when(quoted_column(name).isNull(), null_rank).otherwise(
                coalesce(quoted_column(code_column_name(name)), lit(unseen_rank))
            )
            encoded_df = lookup(
                encoded_df,
                ranks_df.toDF(name, code_column_name(name)),
                name,
                hot=hot_keys,
            ).withColumn(code_column_name(name), rank)
        return encoded_df

    def feature_values(self) -> Column:
        """Return an array column of feature values, in vector order, for the output of ``with_slots``."""
        numeric_features = (
            _encode_numeric_feature(quoted_column(name).cast("double"))
            for name in self.getOrDefault(self.numbers)
        )
        return array(
            *numeric_features,
            *(
                quoted_column(code_column_name(name)).cast("double")
                for name in self.coded_names()
            ),
        )

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``FEATURE_VECTOR_COLUMN`` to the ``with_slots`` output of this encoder or one with additional features."""
        vector = array_to_vector(self.feature_values())
        return encoded_df.select(
            "*", vector.alias(FEATURE_VECTOR_COLUMN, metadata=self._vector_metadata())
        )

    def write(self) -> DefaultParamsWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EncoderReader(cls)

    def _with_codes(self, df: DataFrame) -> DataFrame:
        categories, levels, inline_limit = map(
            self.getOrDefault, (self.categories, self.levels, self.inlineLimit)
        )
        rank_columns = {
            ORDINAL_SOURCE_COLUMNS[name]: code_column_name(name)
            for name in self.getOrDefault(self.ordinals)
        }
        df = encoding.encode_categories(
            df, self.tables.get("string"), list(categories), inline_limit, levels
        )
        df = encoding.encode_ranks(
            df, self.tables.get("bigint"), rank_columns, inline_limit, levels
        )

        def resolve_code(name: str, mode_code: int, has_null: bool) -> Column:
            code = quoted_column(code_column_name(name))
            level_count = levels[name][0]
            return (
                when(code < level_count, code)
                .when(code.isNull() & lit(has_null), level_count)
                .otherwise(mode_code)
            )

        return df.withColumns(
            {
                code_column_name(name): resolve_code(name, *stats)
                for name, stats in categories.items()
            }
        )

    def _vector_metadata(self) -> dict:
        categories = self.getOrDefault(self.categories)
        levels = self.getOrDefault(self.levels)
        attributes: dict[str, list[dict]] = {}
        for index, name in enumerate(self.feature_names()):
            if name in categories and name not in self.getOrDefault(self.byRisk):
                cardinality = levels[name][0] + categories[name][1]
                attributes.setdefault("nominal", []).append(
                    {"idx": index, "name": name, "num_vals": cardinality}
                )
            else:
                attributes.setdefault("numeric", []).append(
                    {"idx": index, "name": name}
                )
        return {
            "ml_attr": {"attrs": attributes, "num_attrs": len(self.feature_names())}
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_vector(self.with_slots(dataset))


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance,
            path,
            self.sparkSession,
            {"tables": list(self.instance.tables)},
        )
        for table_name, table in self.instance.tables.items():
            table.write.parquet(f"{path}/levels/{table_name}")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> TreeEncoderModel:
        """Load the model and copy its lookup tables, so it keeps working if a newer model overwrites ``path``."""
        model = super().load(path)
        spark = self.sparkSession
        table_names = self.loadMetadata(path, spark)["tables"]
        model.tables = {
            name: stage_as_parquet(
                spark.read.parquet(f"{path}/levels/{name}"), "levels"
            )
            for name in table_names
        }
        return model


def _encode_numeric_feature(value: Column) -> Column:
    # NaN sorts above every number, so use ``greatest`` for both bounds to preserve it; ``least`` would drop it.
    lower_bound = lit(-NUMBER_BOUND)
    lower_clipped = greatest(coalesce(value, lit(math.nan)), lower_bound)
    return nanvl(-greatest(-lower_clipped, lower_bound), lit(MISSING_NUMBER_SENTINEL))


class TreeEncoder(Stage, Estimator):
    """Learns all levels of every string column. All columns not in ``exclude`` are features."""

    exclude = declare_param("exclude", "columns that are not features")
    inlineLimit = declare_param(
        "inlineLimit",
        "the most levels that are kept in the model's parameters for a column",
    )
    # Month columns are excluded because the ordinal features already encode their order.
    _defaults = {
        "exclude": [LABEL, *ORDINAL_SOURCE_COLUMNS.values()],
        "inlineLimit": encoding.INLINE_LEVEL_LIMIT,
    }

    def _fit(self, dataset: DataFrame) -> TreeEncoderModel:
        dtypes = {
            name: dtype
            for name, dtype in dataset.dtypes
            if name not in self.getOrDefault(self.exclude)
        }
        ordinal_columns = [name for name in dtypes if name in ORDINAL_SOURCE_COLUMNS]
        nominal_columns = [
            name
            for name, dtype in dtypes.items()
            if dtype == "string" and name not in ORDINAL_SOURCE_COLUMNS
        ]
        inline_limit = self.getOrDefault(self.inlineLimit)

        levels, column_stats, tables = {}, {}, {}
        for dtype, names in (
            ("string", nominal_columns),
            ("bigint", [ORDINAL_SOURCE_COLUMNS[name] for name in ordinal_columns]),
        ):
            if names:
                level_counts_df = encoding.count_levels(dataset, names)
                summaries = {
                    name: summary
                    for name, *summary in _summarise_levels(
                        level_counts_df, inline_limit
                    ).collect()
                }
                for name in names:
                    level_count, first_levels, *column_stats[name] = summaries.get(
                        name, (0, [], 0, True)
                    )
                    levels[name] = (
                        level_count,
                        first_levels if level_count <= inline_limit else [],
                    )
                if any(levels[name][0] > inline_limit for name in names):
                    tables[dtype] = stage_as_parquet(
                        level_counts_df.dropna().drop("count"), "levels"
                    )

        fallback_ranks = {}
        if LABEL in dataset.columns and (
            high_cardinality_columns := [
                name for name in nominal_columns if levels[name][0] > SET_SPLIT_LIMIT
            ]
        ):
            ranks_df = stage_as_parquet(
                _rank_levels_by_default_rate(dataset, high_cardinality_columns),
                "level-places",
            )
            fallback_ranks = {
                name: fallbacks
                for name, *fallbacks in _get_fallback_ranks(ranks_df).collect()
            }
            tables["places"] = ranks_df.dropna().drop("count")

        model = TreeEncoderModel(
            numbers=[name for name, dtype in dtypes.items() if dtype != "string"],
            ordinals=ordinal_columns,
            categories={name: column_stats[name] for name in nominal_columns},
            levels=levels,
            inlineLimit=inline_limit,
            byRisk=fallback_ranks,
        )
        model.tables = tables
        return model


def _summarise_levels(level_counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each column's cardinality, first ``limit`` levels, most frequent code and whether it has nulls."""
    return level_counts_df.groupBy("column_name").agg(
        count("level"),
        sort_array(collect_list(when(col("code") < limit, col("level")))),
        F.min(struct(-col("count"), "code"))["code"],
        bool_or(col("level").isNull()),
    )


def _rank_levels_by_default_rate(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rank all levels, including null, by default rate then code point, as ``(column_name, level, place, count)``."""
    rates_df = (
        unpivot_columns(df, {name: quoted_column(name) for name in columns}, LABEL)
        .groupBy("column_name", "value")
        .agg(
            struct(avg(LABEL).alias("rate"), "value").alias("risk"),
            count("*").alias("count"),
        )
    )
    ranked_df = add_running_totals(
        rates_df.withColumn("levels", lit(1)), "column_name", "risk", ["levels"]
    )
    return ranked_df.select(
        "column_name",
        col("value").alias("level"),
        col("levels_before").alias("place"),
        "count",
    )


def _get_fallback_ranks(ranks_df: DataFrame) -> DataFrame:
    """Return each column's mode rank and null rank. The null rank defaults to the mode rank if there are no nulls."""
    level = col("level")
    mode_rank = min_by("place", nulls_last_sort_key(-col("count"), level))
    null_rank = F.max(when(level.isNull(), col("place")))
    return ranks_df.groupBy("column_name").agg(
        mode_rank, coalesce(null_rank, mode_rank)
    )
