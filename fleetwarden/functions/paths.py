"""Column expressions for slash-separated paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName, as_column


def base_name(path: ColumnOrName) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent(path: ColumnOrName) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    # Slicing by byte offset avoids three passes over the characters.
    n_bytes = F.octet_length(path) - F.octet_length(base_name(path)) - 1
    return F.substring(as_column(path).cast("binary"), 1, n_bytes).cast("string")


def join_path(directory: ColumnOrName, name: str) -> Column:
    """Return the path of `name` inside `directory`."""
    return F.concat(directory, F.lit("/" + name))


def relative_to(path: ColumnOrName, directory: ColumnOrName) -> Column:
    """Return `path` relative to `directory`, which must be one of its ancestors."""
    return F.substr(path, F.length(directory) + 2)


def is_within(path: ColumnOrName, directory: ColumnOrName) -> Column:
    """Check whether `path` is `directory` or one of its descendants."""
    return F.startswith(join_path(path, ""), join_path(directory, ""))


def explode_ancestors(
    rows: DataFrame, path: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per ancestor (the prefix before each slash) in `output_col`.

    This turns a path-prefix check into an equality, so files can be matched to directories with an
    equi-join or aggregation instead of being compared with every directory on their server.
    """
    n_slashes = F.size(F.split(path, "/")) - 1
    levels = F.explode(F.when(n_slashes > 0, F.sequence(F.lit(1), n_slashes)))
    ancestor = F.call_function("substring_index", path, F.lit("/"), F.col("_level"))
    return (
        rows.withColumn("_level", levels)
        .withColumn(output_col, ancestor)
        .drop("_level")
    )


def safe_folder_name(value: ColumnOrName) -> Column:
    """Return the value if it is a portable directory name, otherwise a name based on its hash."""
    text = as_column(value).cast("string")
    is_portable = text.rlike(r"\A[a-z0-9][a-z0-9._-]{0,119}\z")
    return F.when(is_portable, text).otherwise(F.concat(F.lit("-"), F.sha2(text, 256)))
