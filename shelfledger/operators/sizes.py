"""DataFrame size estimates for choosing between equivalent query plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfledger.functions.names import quoted

_BYTES_PER_FIELD = 24

# Below this on-disk size per core, there may be fewer row groups than cores.
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size: string and binary lengths plus a fixed overhead per field and element."""
    return sum(
        (_value_bytes(col(quoted(field.name)), field.dataType) for field in df.schema),
        lit(0),
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    overhead = lit(_BYTES_PER_FIELD).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            size = overhead + octet_length(value)
        case StructType():
            size = sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                overhead,
            )
        case ArrayType():
            size = aggregate(
                value,
                overhead,
                lambda acc, x: acc + _value_bytes(x, data_type.elementType),
            )
        case MapType():
            key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
            size = key_bytes + _value_bytes(
                map_values(value), ArrayType(data_type.valueType)
            )
        case _:
            return overhead
    return coalesce(size, overhead)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )
