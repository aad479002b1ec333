"""A plain-Python re-computation of the site report, one site at a time.

It follows the report's rules literally with Python's own tools (``re``,
``urllib.parse.urljoin``, ``str.strip``) so that the Spark expressions can be
checked against an independent implementation on small tables. Only the
HTML tokenizer is shared; it has its own hand-written cases.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin, urlsplit

from faxsift.functions.markup import parse_html

PHONE = re.compile(r"(?:\+?1 ?[-.(]? ?)?(?:\( ?\d{3} ?\)|\d{3}) ?[-.]? ?\d{3} ?[-.]? ?\d{4}")
LABEL = re.compile(r"(?<!\w)(?:fax|facsimile)(?!\w)", re.IGNORECASE)
KEYWORD = re.compile(
    r"contact|directory|staff|about|administration|office|communications|district|school\s*board", re.IGNORECASE
)
WS = re.compile(r"\s+")
PROBES = ("/contact", "/contact-us", "/contactus", "/directory", "/staff", "/about")
REDIRECTS = (301, 302, 303, 307, 308)


def normalize(raw):
    s = (raw or "").strip()
    if not s:
        return ""
    if s.startswith("http://") or s.startswith("https://"):
        return s
    return "http://" + s


def lookup_key(url):
    u = url.split("#", 1)[0]
    if "://" not in u:
        return u
    scheme, rest = u.split("://", 1)
    m = re.match(r"([^/?]*)(.*)", rest, re.S)
    return scheme.lower() + "://" + m.group(1).lower() + (m.group(2) or "/")


def parseable(url):
    try:
        urlsplit(url)
        return True
    except ValueError:
        return False


def host_key(url):
    m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", url, re.S)
    return (m.group(1) if m else "").lower().replace("www.", "")


def is_html(ctype):
    if ctype is None or ctype == "":
        return True
    low = ctype.lower()
    return "text/html" in low or "application/xhtml+xml" in low


def snapshot(fetches):
    """{lookup_key: row} with the latest fetched_at, then larger fetch_id."""
    best = {}
    for r in fetches:
        k = lookup_key(r["url"])
        cur = best.get(k)
        if cur is None or (r["fetched_at"], r["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            best[k] = r
    return best


def redirects(row):
    return row["status"] in REDIRECTS and row["location"] is not None


def resolve(snap, key):
    """(final_key, hops, outcome, final_row)."""
    cur, hops = key, 0
    while True:
        row = snap.get(cur)
        if row is None:
            return cur, hops, "missing", None
        if not redirects(row):
            return cur, hops, "final", row
        if hops == 30:
            return cur, hops, "too_many", None
        cur = lookup_key(urljoin(row["url"], row["location"]))
        hops += 1


def gate(snap, key):
    """(outcome, error_class, error_message, final_row)."""
    if key not in snap:
        return "error", "NotInSnapshot", "no stored response", None
    _, _, outcome, row = resolve(snap, key)
    if outcome == "too_many":
        return "error", "TooManyRedirects", "Exceeded 30 redirects.", None
    if outcome == "missing":
        return "error", "NotInSnapshot", "no stored response", None
    if row["error_class"] is not None:
        return "error", row["error_class"], row["error_message"], row
    st = row["status"]
    if st is not None and 400 <= st <= 599:
        return "error", "HTTPError", row["error_message"] if row["error_message"] is not None else str(st), row
    if not is_html(row["content_type"]) or not row["html"]:
        return "skipped", None, None, row
    return "ok", None, None, row


def page(html):
    """(title, links, ranked, hits) of one body."""
    text, title, links = parse_html(html)
    c = WS.sub(" ", text)
    n = len(c)
    matches = []
    for pos, m in enumerate(PHONE.finditer(c)):
        s, e = m.start(), m.end()
        near = c[max(0, s - 40):min(n, e + 40)]
        wide = c[max(0, s - 120):min(n, e + 120)]
        score = 1 + (10 if LABEL.search(near) else 0) + (5 if LABEL.search(wide) else 0)
        digits = re.sub(r"\D", "", m.group(0))
        matches.append((score, pos, m.group(0), digits, near.strip()))
    matches.sort(key=lambda x: (-x[0], x[1]))
    ranked, seen = [], set()
    for score, pos, num, digits, ctx in matches:
        if len(digits) < 10 or digits in seen:
            continue
        seen.add(digits)
        ranked.append({"number": num, "digits": digits, "score": score, "context": ctx})
    mentions = bool(LABEL.search(c))
    hits = [h for h in ranked if mentions or h["score"] >= 11]
    return title, links, ranked, hits


def frontier(website, links):
    cands = []
    for link in links:
        href, text = link["href"], link["anchor_text"]
        if href == "" or href.startswith(("mailto:", "tel:", "javascript:")):
            continue
        if not parseable(href):
            continue
        url = urljoin(website, href)
        if not parseable(url):
            continue
        if host_key(url) != host_key(website):
            continue
        if not (KEYWORD.search(href) or KEYWORD.search(text)):
            continue
        if url not in cands:
            cands.append(url)
    cands = cands[:6]
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", website, re.S)
    root = m.group(1) if m else ""
    out = []
    for u in cands + [root + p for p in PROBES]:
        if u not in out:
            out.append(u)
    return out[:10]


def report(roster, fetches):
    """{roster_id: (website, site_title, fax_numbers, found_on, errors)} and visits."""
    snap = snapshot(fetches)
    pages = {}
    out, visits = {}, {}

    def facts(row):
        if row["fetch_id"] not in pages:
            pages[row["fetch_id"]] = page(row["html"])
        return pages[row["fetch_id"]]

    def visit(url):
        key = lookup_key(url) if parseable(url) else None
        if key is None:
            return "error", "NotInSnapshot", "no stored response", None
        return gate(snap, key)

    for r in roster:
        website = normalize(r["website"])
        if website == "":
            out[r["roster_id"]] = (website, "", "Not found", "", "Empty URL")
            continue
        outcome, cls, msg, row = visit(website)
        vs = [(0, website, outcome, cls, msg, row)]
        if outcome == "error":
            out[r["roster_id"]] = (website, "", "Not found", "", f"Homepage error: {cls}: {msg}")
        elif outcome == "skipped":
            out[r["roster_id"]] = (website, "", "Not found", "", "Non-HTML or empty content at homepage")
        else:
            title, links, _, _ = facts(row)
            for rank, url in enumerate(frontier(website, links), 1):
                o, c, m, rw = visit(url)
                vs.append((rank, url, o, c, m, rw))
            numbers, seen, found_on, errors = [], set(), [], []
            for rank, url, o, c, m, rw in vs:
                if o == "ok":
                    hits = facts(rw)[3]
                    if hits:
                        found_on.append(url)
                    for h in hits:
                        if h["digits"] not in seen:
                            seen.add(h["digits"])
                            numbers.append(h["number"])
                elif o == "error" and rank > 0:
                    errors.append(f"Error fetching {url}: {c}")
            out[r["roster_id"]] = (
                website, title, "; ".join(numbers) or "Not found", "; ".join(found_on), "; ".join(errors)
            )
        visits[r["roster_id"]] = [(rank, url, o, c, m) for rank, url, o, c, m, _ in vs]
    return out, visits


def homepage_report(roster, fetches):
    """{roster_id: (website, site_title, fax_numbers, found_on, errors)} from homepages only."""
    snap = snapshot(fetches)
    out = {}
    for r in roster:
        website = normalize(r["website"])
        if website == "":
            out[r["roster_id"]] = (website, "", "Not found", "", "Empty URL")
            continue
        if parseable(website):
            outcome, cls, msg, row = gate(snap, lookup_key(website))
        else:
            outcome, cls, msg, row = "error", "NotInSnapshot", "no stored response", None
        if outcome == "error":
            out[r["roster_id"]] = (website, "", "Not found", "", f"Homepage error: {cls}: {msg}")
        elif outcome == "skipped":
            out[r["roster_id"]] = (website, "", "Not found", "", "Non-HTML or empty content at homepage")
        else:
            title, _, _, hits = page(row["html"])
            numbers = "; ".join(h["number"] for h in hits)
            out[r["roster_id"]] = (website, title, numbers or "Not found", website if numbers else "", "")
    return out


def site_numbers(roster, fetches):
    """Per roster row with an ok homepage: its fax list and its contact numbers.

    Faxes: [(number, digits, score, context, url)] first visit winning.
    Contacts: {digits: (number, score, context, page_rank, url, accepted)}
    where accepted means some visited page accepted the number.
    """
    snap = snapshot(fetches)
    pages = {}
    result = {}
    for r in roster:
        website = normalize(r["website"])
        if website == "" or not parseable(website):
            continue
        outcome, _, _, row = gate(snap, lookup_key(website))
        if outcome != "ok":
            continue
        if row["fetch_id"] not in pages:
            pages[row["fetch_id"]] = page(row["html"])
        visits = [(0, website, row)]
        for rank, url in enumerate(frontier(website, pages[row["fetch_id"]][1]), 1):
            o, _, _, rw = gate(snap, lookup_key(url)) if parseable(url) else ("error", None, None, None)
            if o == "ok":
                visits.append((rank, url, rw))
        faxes, contacts, accepted = [], {}, set()
        for rank, url, rw in visits:
            if rw["fetch_id"] not in pages:
                pages[rw["fetch_id"]] = page(rw["html"])
            _, _, ranked, hits = pages[rw["fetch_id"]]
            for h in hits:
                accepted.add(h["digits"])
                if all(f[1] != h["digits"] for f in faxes):
                    faxes.append((h["number"], h["digits"], h["score"], h["context"], url))
            for h in ranked:
                contacts.setdefault(h["digits"], (h["number"], h["score"], h["context"], rank, url))
        result[r["roster_id"]] = (faxes, {d: c + (d in accepted,) for d, c in contacts.items()})
    return result
