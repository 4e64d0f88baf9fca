"""Table, file and request names.

Bronze table names carry their origin as data: ``bronze_<table>_<service>_<kind>``
with kind ``schema`` or ``data``.  These functions compose such names and parse
them back, all as Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The services whose tag the catalog summary recognises in a table name, in the
# order their tags are removed.
KNOWN_SERVICES = ("dynamodb", "athena", "postgres")

TABLE_PATH_PREFIX = "/tables/name/"
MAIL_DOMAIN = "corp.example"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def schema_name(table_name: Column | str, services=KNOWN_SERVICES) -> Column:
    """Source table name: text after the first ``_``, without kind and service tags.

    Every ``_schema`` is removed (case-sensitive), then every ``_<service>``
    ignoring case, one service after another.  NULL when there is no ``_``.
    """
    t = _c(table_name)
    rest = F.when(F.instr(t, "_") > 0, F.substr(t, F.instr(t, "_") + 1))
    rest = F.replace(rest, F.lit("_schema"), F.lit(""))
    for s in services:
        rest = F.regexp_replace(rest, "(?i)_" + s, "")
    return rest


def service_of(table_name: Column | str, services=KNOWN_SERVICES) -> Column:
    """Leftmost known service named in ``table_name``, as written; '' when none."""
    return F.regexp_extract(_c(table_name), "(?i)(" + "|".join(services) + ")", 1)


def contains_token(col: Column | str, token: str = "omd") -> Column:
    """Whether ``col`` contains ``token`` in any case, even inside a word."""
    return F.lower(_c(col)).contains(token.lower())


def export_name(table_name: Column | str, excluded_token: str = "omd") -> Column:
    """CSV file of a bronze table: ``gold_`` + name without ``bronze_`` + ``.csv``.

    NULL for names holding the excluded token in any case.
    """
    t = _c(table_name)
    name = F.concat(F.lit("gold_"), F.replace(t, F.lit("bronze_"), F.lit("")), F.lit(".csv"))
    return F.when(~contains_token(t, excluded_token), name)


def bronze_table(table: Column | str, service: Column | str, kind: str = "schema") -> Column:
    """``bronze_<table>_<service>_<kind>``; NULL when a part is NULL."""
    return F.concat(F.lit("bronze_"), _c(table), F.lit("_"), _c(service), F.lit("_" + kind))


def fqn_from_path(path: Column | str) -> Column:
    """Fully qualified table name from a ``/tables/name/<fqn>/`` request path."""
    p = _c(path)
    p = F.regexp_replace(p, "^" + TABLE_PATH_PREFIX, "")
    return F.regexp_replace(p, r"/\z", "")


def request_path(prefix: Column | str, table: Column | str) -> Column:
    """Table-document request path; a table name holding ``.`` is double-quoted."""
    t = _c(table)
    quoted = F.when(F.instr(t, ".") > 0, F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t)
    return F.concat(F.lit(TABLE_PATH_PREFIX), _c(prefix), F.lit("."), quoted, F.lit("/"))


def owner_email(owner: Column | str, mail_domain: str = MAIL_DOMAIN) -> Column:
    """Lower-cased owner name plus the mail domain; not sanitised."""
    return F.concat(F.lower(_c(owner)), F.lit("@" + mail_domain))


def epoch_seconds_text(epoch: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction truncated; NULL for what is no number.

    Built on TIMESTAMP_NTZ so the result does not depend on the session time zone.
    """
    secs = _c(epoch).try_cast("bigint")
    ntz = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ntz.cast("string")


def split_fqn(fqn: Column | str) -> Column:
    """Parts of a dotted name, splitting only on dots outside double quotes.

    Read left to right: text between a quote and the next quote is inside.
    The name is cut at its quotes; dots in the outside pieces (even
    positions) become a separator character, the pieces are joined back and
    split on that character.  A part wrapped in double quotes loses them.
    """
    sep = "\u0001"
    pieces = F.split(_c(fqn), '"', -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit("."), F.lit(sep))).otherwise(p))
    parts = F.split(F.array_join(marked, '"'), sep, -1)
    return F.transform(parts, lambda p: F.regexp_replace(p, r'^"(.*)"\z', "$1"))
