"""Pieces of the DuckDB SQL that states the expected result of the jobs.

The SQL runs over the stored tables registered as views under their own
names and is used to test the Spark jobs; it is not on any job's path.
"""

_OUTER_SPACE = r"[\x00-\x20]*"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NAMED = r"[+-]?(?i:inf|infinity)|(?i:nan)"


def lenient_double_sql(col: str) -> str:
    """DuckDB form of ``marketlens.functions.numeric.lenient_double``, but for
    hexadecimal floats, which DuckDB does not read."""
    return (
        f"CASE WHEN regexp_matches({col}, '^{_OUTER_SPACE}(({_DECIMAL})[dDfF]?|{_NAMED}){_OUTER_SPACE}\\z') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_DECIMAL}|{_NAMED}') AS DOUBLE) END"
    )


def finite_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND isfinite({col}))"


# app_listings with the two parsed measures appended.
MEASURED_LISTINGS_SQL = (
    "SELECT *, "
    + lenient_double_sql("rating") + " AS rating_num, "
    + lenient_double_sql("reviews_count") + " AS reviews_num FROM app_listings"
)

# Finite complete cases: the training rows of every model.
TRAINING_ROWS_SQL = (
    f"SELECT * FROM ({MEASURED_LISTINGS_SQL}) m "
    f"WHERE {finite_sql('rating_num')} AND {finite_sql('reviews_num')}"
)

# Developer baskets as (row id, word): split at single spaces, repeats removed.
def basket_words_sql(col: str, cond: str) -> str:
    return (
        f"SELECT DISTINCT rid, w FROM (SELECT row_number() OVER () AS rid, {col} AS t "
        f"FROM app_listings WHERE {cond}) b, unnest(string_split(t, ' ')) AS u(w)"
    )


def canonical_name_sql(col: str) -> str:
    """DuckDB form of ``marketlens.operators.quality.canonical_name``."""
    low = f"lower(trim(regexp_replace({col}, '[\\t\\n\\x0B\\f\\r \\x{{00A0}}]+', ' ', 'g')))"
    words = f"string_split({low}, ' ')"
    return (
        f"nullif(CASE WHEN len({words}) >= 2 AND {words}[1] = {words}[2] "
        f"THEN array_to_string({words}[2:], ' ') ELSE {low} END, '')"
    )
