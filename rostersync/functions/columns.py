"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_on(flag: Column | str) -> Column:
    """True only when an ``on``/``off`` flag is exactly ``on``.

    ``ON``, ``yes``, an empty string and null all give false, never null.
    """
    return _col(flag).eqNullSafe(F.lit("on"))


def parse_true_false(text: Column | str) -> Column:
    """Parse an exported ``True``/``False`` flag, ignoring case.

    Anything else, null included, gives null.
    """
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def differs(a: Column | str, b: Column | str) -> Column:
    """``a <> b`` where a null on either side counts as a difference.

    Null against null is also a difference, so an account with a null compared
    attribute is updated on every run.  Never null itself.
    """
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def email_domain(email: Column | str) -> Column:
    """Lower-cased text after the first ``@``; null when there is no ``@``."""
    e = _col(email)
    at = F.instr(e, "@")
    return F.when(at > 0, F.lower(F.substr(e, at + 1)))


def ancestor_paths(
    path: Column | str, include_self: bool = True, root_covers_all: bool = True
) -> Column:
    """Every org-unit path ``u`` that covers ``path``, as an array.

    ``u`` covers ``p`` when ``p == u`` or ``p`` starts with ``u + '/'``.  Those
    ``u`` are exactly the prefixes of ``p`` that end just before a ``/``, plus
    ``p`` itself.  With ``root_covers_all`` the root ``/`` also covers every
    path that starts with ``/``.  Without ``include_self`` only proper
    ancestors are returned.  A null path gives a null array, which ``explode``
    skips.

    Exploding this array turns a prefix (subtree) match into an equi-join on
    the ancestor, which Spark plans as a hash or broadcast join instead of a
    nested loop over all pairs.
    """
    p = _col(path)
    parts = F.split(p, "/", -1)
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(1), n), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")
    )
    if not include_self:
        prefixes = F.slice(prefixes, F.lit(1), n - 1)
    if root_covers_all:
        root_applies = p.startswith("/")
        if not include_self:
            root_applies = root_applies & (p != "/")
        prefixes = F.when(
            root_applies, F.concat(prefixes, F.array(F.lit("/")))
        ).otherwise(prefixes)
    return F.when(p.isNotNull(), F.array_distinct(prefixes))
