"""Patterns and constants that define what the crawl looks for.

All patterns are Java regular expressions, evaluated inside Spark's JVM.
They restate the detection rules for text whose white space has already been
collapsed to single ordinary spaces.
"""

# Python's 29 white space characters (str.isspace), as a Java character class.
WS_CLASS = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A run of white space, and leading or trailing white space.
WS_RUN = WS_CLASS + "+"
WS_EDGES = "^" + WS_CLASS + "+|" + WS_CLASS + "+$"

# North American phone number shape, for collapsed text: optional +1 or 1,
# area code with or without parentheses, then 3 and 4 digits with optional
# '-' or '.' separators, each separator allowing one space on either side.
PHONE = (
    r"(?:\+?1 ?[-.(]? ?)?(?:\( ?\p{Nd}{3} ?\)|\p{Nd}{3}) ?[-.]? ?"
    r"\p{Nd}{3} ?[-.]? ?\p{Nd}{4}"
)

# Everything that is not a decimal digit; removing it gives a number's key.
NON_DIGIT = r"\P{Nd}"

# Fax labels: whole words, any case. The letters come first and the character
# before them last, so that most positions of a text fail at once.
LABEL = r"(?iu)(?:fax|facsimile)(?![\p{L}\p{N}_])(?<![\p{L}\p{N}_](?:fax|facsimile))"


# Link keywords that suggest a contact page, matched as substrings, any case.
KEYWORD = (
    r"(?iu)(contact|directory|staff|about|administration|office|"
    r"communications|district|school" + WS_CLASS + r"*board)"
)

# Link schemes that cannot lead to a page (case-sensitive prefixes).
DEAD_LINK_PREFIXES = ("mailto:", "tel:", "javascript:")

# Well-known contact paths tried at every usable site's host root, in order.
PROBE_PATHS = ("/contact", "/contact-us", "/contactus", "/directory", "/staff", "/about")

# Content types accepted as HTML (substring tests on the lower-cased header).
HTML_TYPES = ("text/html", "application/xhtml+xml")

# Redirect statuses that are followed, and the most redirects followed.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

# Context radii around a match, in code points.
NEAR_RADIUS = 40
WIDE_RADIUS = 120

# Score parts: every match, a label in the near window, one in the wide window.
BASE_SCORE = 1
NEAR_BONUS = 10
WIDE_BONUS = 5

# Minimum digits in a number's key, and the score that accepts a number on a
# page that does not otherwise mention a fax label.
MIN_DIGITS = 10
ACCEPT_SCORE = 11

# Discovered links per site, and sub-pages visited per site.
MAX_CANDIDATES = 6
MAX_SUBPAGES = 10

# Report separators and sentinels.
SEPARATOR = "; "
NOT_FOUND = "Not found"
EMPTY_URL = "Empty URL"
HOMEPAGE_SKIPPED = "Non-HTML or empty content at homepage"

# Progress checkpoint interval, in roster rows.
CHECKPOINT_INTERVAL = 25

# Classes and messages for failures that have no stored transport error.
NOT_IN_SNAPSHOT = "NotInSnapshot"
NOT_IN_SNAPSHOT_MESSAGE = "no stored response"
TOO_MANY_REDIRECTS = "TooManyRedirects"
TOO_MANY_REDIRECTS_MESSAGE = "Exceeded 30 redirects."
HTTP_ERROR = "HTTPError"
