"""Stateless encodings of carrier and airport codes. A code's index never depends on other rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    conv,
    lit,
    md5,
    substring,
    when,
)

from blocktime.domain import CARRIERS, DEST_BUCKETS, ORIGIN_BUCKETS
from blocktime.functions.literals import array_literal

UNKNOWN_INDEX = -1


def index_vocabulary(code: Column, vocabulary: Sequence[str] = CARRIERS) -> Column:
    """Return the code's zero-based vocabulary index, or -1 if it is null or out of vocabulary."""
    index = array_position(array_literal(vocabulary, "string"), code) - 1
    return coalesce(index.cast("int"), lit(UNKNOWN_INDEX))


def hash_bucket(code: Column, num_buckets: int) -> Column:
    """Return the first 32 bits of the code's MD5 modulo ``num_buckets``, or -1 if null or empty.

    MD5 gives the same bucket in every language, so a saved model can be served outside Spark.
    """
    digest = conv(substring(md5(code), 1, 8), 16, 10).cast("bigint")
    return when(code != "", (digest % num_buckets).cast("int")).otherwise(UNKNOWN_INDEX)


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical feature, encoded with either a fixed vocabulary or hash buckets."""

    name: str
    vocabulary: tuple[str, ...] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if bool(self.vocabulary) == (self.buckets > 0):
            raise ValueError(
                f"category {self.name} needs either a vocabulary or buckets"
            )

    @property
    def size(self) -> int:
        """The number of hash buckets or vocabulary entries."""
        return self.buckets or len(self.vocabulary)

    @property
    def slot_name(self) -> str:
        """The name of the encoded column."""
        return f"{self.name}_{'bucket' if self.buckets else 'index'}"

    def slot(self, code: Column | None = None) -> Column:
        """Encode ``code`` (by default the feature's column) as a bucket or vocabulary index."""
        code = col(self.name) if code is None else code
        if self.buckets:
            return hash_bucket(code, self.buckets)
        return index_vocabulary(code, self.vocabulary)


CATEGORICAL_FEATURES = (
    CategoricalFeature("carrier", vocabulary=CARRIERS),
    CategoricalFeature("origin", buckets=ORIGIN_BUCKETS),
    CategoricalFeature("dest", buckets=DEST_BUCKETS),
)
