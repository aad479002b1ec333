"""URL column expressions: normalising, keys and relative-reference resolution.

Everything here builds Spark ``Column`` expressions, so URL work stays in
the JVM. Multi-step work (resolving a reference, then keying the result) is
written as *stages*: each stage reads earlier results by name, so no
sub-expression is copied into its consumers. ``apply_to_frame`` runs the
stages as successive projections; ``apply_to_array`` runs them over an
array of structs with chained ``transform`` calls, keeping one row per page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.patterns import WS_EDGES

Getter = Callable[[str], Column]
Stage = Callable[[Getter], dict[str, Column]]

# A URL split the way the standard parser does: optional scheme (a letter,
# then letters, digits, '+', '-' or '.'), optional '//' authority, path,
# optional '?' query, optional '#' fragment.
URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (all Unicode white space)."""
    return F.regexp_replace(c, WS_EDGES, "")


def normalize_url(raw: Column) -> Column:
    """Start URL for a roster value: stripped, '' when empty, else with a scheme.

    Only values starting with 'http://' or 'https://' (case-sensitive) keep
    their form; anything else gets 'http://' in front.
    """
    s = strip_ws(F.coalesce(raw, F.lit("")))
    return (
        F.when(s == "", F.lit(""))
        .when(s.startswith("http://") | s.startswith("https://"), s)
        .otherwise(F.concat(F.lit("http://"), s))
    )


def _key_from(nofrag: Column) -> Column:
    pat = r"(?s)^(.*?)://([^/?]*)(.*)$"
    rest = F.regexp_extract(nofrag, pat, 3)
    return F.when(
        nofrag.contains("://"),
        F.concat(
            F.lower(F.regexp_extract(nofrag, pat, 1)), F.lit("://"),
            F.lower(F.regexp_extract(nofrag, pat, 2)),
            F.when(rest == "", F.lit("/")).otherwise(rest),
        ),
    ).otherwise(nofrag)


def lookup_key(url: Column) -> Column:
    """Key under which a stored response is found for a URL.

    The fragment is cut, scheme and host are lower-cased, and '/' stands for
    an empty path. Text without '://' only loses its fragment. Pass a plain
    column: the input is referenced several times.
    """
    return _key_from(F.substring_index(url, "#", 1))


def lookup_key_stages(src: str, out: str) -> list[Stage]:
    tmp = f"_{out}_nofrag"
    return [
        lambda g: {tmp: F.substring_index(g(src), "#", 1)},
        lambda g: {out: _key_from(g(tmp))},
    ]


def authority(url: Column) -> Column:
    """The authority of a URL: text after '//' up to '/', '?', '#' or end.

    Only a '//' right after an optional scheme starts an authority, as in the
    standard URL parser; other URLs have an empty authority.
    """
    return F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)


def host_key(url: Column) -> Column:
    """Authority lower-cased with every 'www.' removed; ports and users count."""
    return F.replace(F.lower(authority(url)), F.lit("www."), F.lit(""))


def first_host(url: Column) -> Column:
    """Text after the first '://' up to '/', '?', '#' or end; '' without '://'."""
    return F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)


def bad_authority(auth: Column) -> Column:
    """True when an authority cannot be parsed: stray or invalid brackets."""
    has_bracket = auth.rlike(r"[\[\]]")
    good_v6 = auth.rlike(r"^([^@\[\]]*@)?\[[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\](:[0-9]*)?$")
    return has_bracket & ~good_v6


def url_is_parseable(url: Column) -> Column:
    """False for URLs whose authority a standard URL parser rejects."""
    return ~bad_authority(authority(url))


def site_root(website: Column) -> Column:
    """Scheme, '://' and authority as written, for building host-root URLs."""
    return F.regexp_extract(website, r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def _parts(p: str, src: Column) -> dict[str, Column]:
    return {
        f"{p}scheme": F.lower(F.regexp_extract(src, URL_PARTS, 1)),
        f"{p}has_net": F.regexp_extract(src, URL_PARTS, 2) != "",
        f"{p}net": F.regexp_extract(src, URL_PARTS, 3),
        f"{p}path": F.regexp_extract(src, URL_PARTS, 4),
        f"{p}query": F.regexp_extract(src, URL_PARTS, 5),
        f"{p}frag": F.regexp_extract(src, URL_PARTS, 6),
    }


def _unsplit(scheme: Column, net: Column, path: Column, query: Column, frag: Column) -> Column:
    """Assemble URL parts; an empty query or fragment is left out."""
    p = F.when((path != "") & ~path.startswith("/"), F.concat(F.lit("/"), path)).otherwise(path)
    return F.concat(
        scheme, F.lit("://"), net, p,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(frag != "", F.concat(F.lit("#"), frag)).otherwise(F.lit("")),
    )


def _remove_dots(segments: Column) -> Column:
    """Resolve '.' and '..' segments and join the path with '/'."""
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segments, -1)
    return F.array_join(F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/")


def resolve_stages(base: str, href: str, out: str) -> list[Stage]:
    """Stages that resolve field ``href`` against field ``base`` into ``out``.

    Follows the standard library's URL join: a reference with another
    scheme is returned as written; one with an authority replaces the
    base's and keeps its path as written; an empty path keeps the base path
    (and query, unless the reference has one); other paths are merged with
    the base directory (empty inner segments dropped) and dot segments are
    removed. Query and fragment of the reference are kept. ``out`` is null
    when ``href`` is null or empty. ``{out}_valid`` is false when either
    authority cannot be parsed.
    """
    t = f"_{out}_"

    def clean(g: Getter) -> dict[str, Column]:
        return {
            t + "hu": F.regexp_replace(g(href), r"[\t\r\n]", ""),
            t + "bu": F.regexp_replace(g(base), r"[\t\r\n]", ""),
        }

    def split(g: Getter) -> dict[str, Column]:
        d = _parts(t + "h_", g(t + "hu"))
        d.update(_parts(t + "b_", g(t + "bu")))
        d[t + "h_has_scheme"] = g(t + "hu").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
        return d

    def pieces(g: Getter) -> dict[str, Column]:
        return {
            t + "b_parts": F.split(g(t + "b_path"), "/", -1),
            t + "r_parts": F.split(g(t + "h_path"), "/", -1),
        }

    def merge(g: Getter) -> dict[str, Column]:
        bp = g(t + "b_parts")
        base_dir = F.when(F.element_at(bp, -1) != "", F.slice(bp, 1, F.size(bp) - 1)).otherwise(bp)
        return {t + "merged": F.concat(base_dir, g(t + "r_parts"))}

    def segments(g: Getter) -> dict[str, Column]:
        m = g(t + "merged")
        n = F.size(m)
        inner = F.filter(m, lambda s, i: (i == 0) | (i == n - 1) | (s != ""))
        return {
            t + "segs": F.when(g(t + "h_path").startswith("/"), g(t + "r_parts")).otherwise(inner)
        }

    def dots(g: Getter) -> dict[str, Column]:
        return {t + "rpath": _remove_dots(g(t + "segs"))}

    def assemble(g: Getter) -> dict[str, Column]:
        h_scheme, b_scheme = g(t + "h_scheme"), g(t + "b_scheme")
        scheme = F.when(g(t + "h_has_scheme"), h_scheme).otherwise(b_scheme)
        rpath = g(t + "rpath")
        merged_url = _unsplit(
            scheme, g(t + "b_net"), F.when(rpath == "", F.lit("/")).otherwise(rpath),
            g(t + "h_query"), g(t + "h_frag"),
        )
        with_net = _unsplit(scheme, g(t + "h_net"), g(t + "h_path"), g(t + "h_query"), g(t + "h_frag"))
        empty_path = _unsplit(
            scheme, g(t + "b_net"), g(t + "b_path"),
            F.when(g(t + "h_query") != "", g(t + "h_query")).otherwise(g(t + "b_query")),
            g(t + "h_frag"),
        )
        h = g(href)
        resolved = (
            F.when(h.isNull() | (h == ""), F.lit(None).cast("string"))
            .when(g(t + "h_has_scheme") & (h_scheme != b_scheme), h)
            .when(g(t + "h_has_net") & (g(t + "h_net") != ""), with_net)
            .when(g(t + "h_path") == "", empty_path)
            .otherwise(merged_url)
        )
        return {out: resolved}

    def validity(g: Getter) -> dict[str, Column]:
        return {
            out + "_valid": ~bad_authority(g(t + "h_net"))
            & ~bad_authority(g(t + "b_net"))
            & ~bad_authority(authority(g(out)))
        }

    return [clean, split, pieces, merge, segments, dots, assemble, validity]


def apply_to_frame(df: DataFrame, stages: list[Stage]) -> DataFrame:
    """Run stages as successive projections; temporary fields start with '_'."""
    for stage in stages:
        df = df.withColumns(stage(F.col))
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def _step(stage: Stage, fields: tuple[str, ...]) -> Callable[[Column], Column]:
    def step(x: Column) -> Column:
        new = stage(lambda n: x[n])
        return F.struct(*[x[n].alias(n) for n in fields], *[c.alias(k) for k, c in new.items()])

    return step


def apply_to_array(arr: Column, fields: list[str], stages: list[Stage]) -> tuple[Column, list[str]]:
    """Run stages over every struct of an array; returns the array and its fields.

    Each stage is one ``transform`` whose input is the previous stage's
    array, so later stages read earlier results as struct fields.
    """
    fields = list(fields)
    for stage in stages:
        names = list(stage(F.col).keys())

        arr = F.transform(arr, _step(stage, tuple(fields)))
        fields += names
    kept = [f for f in fields if not f.startswith("_")]
    arr = F.transform(arr, lambda x: F.struct(*[x[n].alias(n) for n in kept]))
    return arr, kept
