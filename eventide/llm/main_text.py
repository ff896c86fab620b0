"""Extract the main text of web pages by classifying their text blocks twice.

The first pass decides blocks by what they hold: much link text means
navigation, and a longer run of prose means main text: by its stop words, or in
any language by its length and few links. Blocks
inside elements that mark menus, adverts, forms, comments and the like are
never main text. Short blocks stay open. The
second pass gives each open block the label of its nearest decided neighbours.

Names and forms also wrap whole pages. What such an element holds stands aside
only if there is more prose around it, or far more in another one.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
    this to was we were which with you
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous par pas pour qui que sa se
    son sur un une vous
    als auch auf aus bei das dass dem den der die ein eine einen er es für hat ich im ist mit nicht noch sich sie sind
    so und von war wie zu
    al como con del el ella ellos entre era esta está este ha las lo los más muy no o para pero por su sus una y
    alla anche che col da dal della delle di gli ho il loro nel nella non per più questo sono tra un
    ao aos as com da das do dos ela ele em foi isso já mais mas na nas não nos os ou pela pelo são se seu sua um uma
    aan dat deze dit door een het hij maar met naar niet nog om ook op te van voor werd wij ze zijn
    ale był była być dla do jak jako jego jej jest już ma na nie od oraz po pod przez się są tak tego to tym w z za że
    а без бы был была были было в во вы где для до его ее если есть же за и из или их к как когда мы на не но о об он
    она они от по при с так также то только у уже что это я
    """.split()
)
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary
    table tbody td tfoot th thead tr ul
    """.split()
)
# Elements that hold no text of the page.
SILENT = "script|style|title|noscript|template|textarea|svg|math|iframe|object|canvas|audio|video"
# Elements whose text is never main text.
ASIDE = frozenset("nav aside footer menu dialog select button search".split())
# Elements that mostly hold no main text, but may wrap all of it.
FORMS = frozenset("form fieldset".split())
# The same by an element's class, id or role.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
    r"masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|signup|login|comments?|"
    r"commentlist|disqus|respond|repl(?:y|ies)|related|recommend\w*|share|sharing|social|widget|contentinfo|complementary|"
    r"search|toolbar|pagination|pager)(?:$|[\s_-])",
    re.I,
)
# Names that tell what the layout has or lacks, such as has-sidebar.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.I)
# Comments can be longer than the text they are about.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|respond|repl(?:y|ies))(?:$|[\s_-])", re.I)
# Neither are adverts and requests for consent, however short the text beside them is.
ADVERT_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr)(?:$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|$)|<(?:svg|math)(?=[\s/])[^>]*/>|<({SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""",
    re.I | re.S,
)
WORDS = re.compile(r"[^\W\d_]+")
# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Two make about a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
SENTENCE_END = re.compile(r"[.!?…。！？।۔؟։]['\"”’»)\]」』]*$")

PROSE_WORDS = 10
PROSE_STOP_WORDS = 0.1
LINK_TEXT = 0.5
# Blocks with fewer links than this are prose in any language if they are long or end like a sentence.
LONG_WORDS = 20
PROSE_LINK_TEXT = 0.2

GOOD, BAD, OPEN = 1, 0, -1


# What an element is: part of the text around it, aside, or aside unless it wraps the text.
PLAIN, APART, WRAPPER, COMMENTS = range(4)


def _role(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ASIDE or (tag == "header" and not in_article):
        return APART
    role = WRAPPER if tag in FORMS else PLAIN
    if not attributes or tag in ("body", "html", "main"):
        return role
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", "")):
            return APART
        if name in ("class", "id", "role"):
            value = LAYOUT.sub("", value)
            if ADVERT_NAMES.search(value):
                return APART
            if ASIDE_NAMES.search(value):
                role = max(role, COMMENTS if COMMENT_NAMES.search(value) else WRAPPER)
    return role


def _wrappers_of_text(around: list[int], comments: list[bool], prose: list[int]) -> list[bool]:
    """Which wrappers hold main text; the first is the page, and each other one stands in ``around``."""
    kept, total = [True], [prose[0]]
    largest = max(p for p, c in zip(prose, comments) if not c)
    for i in range(1, len(around)):
        outside = total[around[i]]
        kept.append(not comments[i] and prose[i] > max(outside, largest // 2))
        total.append(outside + prose[i] * kept[i])
    if not any(p for p, k in zip(prose, kept) if k):  # nothing but comments
        return [True if p else k for p, k in zip(prose, kept)]
    return kept


def text_blocks(page: str) -> list[tuple[str, float, bool]]:
    """The page's blocks in order: text, share of it inside links, and whether it stands aside."""
    blocks, pieces, linked, in_link = [], [], 0, False
    opened: list[tuple[str, int, bool]] = []  # element, its wrapper or -1 if aside, within an article
    around, forms, comments, prose = [0], [False], [False], [0]  # of each wrapper; the first is the page

    def close() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            wrapper, link_share = opened[-1][1] if opened else 0, linked / len(text)
            blocks.append((text, link_share, wrapper))
            if wrapper >= 0 and first_label(text, link_share, False) == GOOD:
                prose[wrapper] += len(text)
        pieces, linked = [], 0

    def enter(tag: str, attributes: str, wrapper: int, article: bool) -> int:
        role = _role(tag, attributes, article)
        if wrapper < 0 or role == APART:
            return -1
        if role != PLAIN:
            around.append(wrapper)
            forms.append(tag in FORMS)
            comments.append(role == COMMENTS)
            prose.append(0)
            return len(around) - 1
        # The main element is never part of an aside, and an article never part of a form.
        while wrapper and (tag == "main" or (tag == "article" and forms[wrapper])):
            wrapper = around[wrapper]
        return wrapper

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if in_link:
            linked += len(text.strip())

    end = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > end:
            add(page[end : mark.start()])
        end = mark.end()
        closing, tag = mark[2], (mark[3] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS or tag == "button":
            close()
            if closing:
                in_link = False
                while any(o[0] == tag for o in opened) and opened.pop()[0] != tag:
                    pass
            else:
                wrapper, article = opened[-1][1:] if opened else (0, False)
                if tag not in ("p", "hr"):
                    article = article or tag in ("article", "main")
                    opened.append((tag, enter(tag, mark[4], wrapper, article), article))
                elif tag == "p" and _role(tag, mark[4], True) != PLAIN:
                    opened.append((tag, enter(tag, mark[4], wrapper, True), True))
    add(page[end:])
    close()
    kept = _wrappers_of_text(around, comments, prose)
    return [(text, link_share, wrapper < 0 or not kept[wrapper]) for text, link_share, wrapper in blocks]


def first_label(text: str, link_share: float, aside: bool) -> int:
    """Good or bad by the block alone, or open."""
    if aside or link_share > LINK_TEXT:
        return BAD
    words = WORDS.findall(text.lower())
    size = len(words) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)
    if size < PROSE_WORDS:
        return OPEN
    if sum(w in STOP_WORDS for w in words) >= PROSE_STOP_WORDS * size:
        return GOOD
    return GOOD if link_share <= PROSE_LINK_TEXT and (size >= LONG_WORDS or SENTENCE_END.search(text)) else OPEN


def inherit(labels: list[int], fixed: list[bool]) -> list[bool]:
    """Decide open blocks by their nearest decided neighbours.

    Blocks that stand aside have their label from the markup and say nothing
    about the text around them. Between a good and a bad neighbour the nearer
    one counts, the good one if both are as near; without any, a block is kept.
    """
    decided = [i for i, (label, f) in enumerate(zip(labels, fixed)) if label != OPEN and not f]
    out, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label == OPEN:
            near = [(abs(d - i), -labels[d]) for d in decided[max(after - 1, 0) : after + 1]]
            label = -min(near)[1] if near else GOOD
        out.append(label == GOOD)
    return out


def main_text(page: str) -> str:
    """Main text of a page: its good blocks in order, joined by an empty line."""
    blocks = text_blocks(page)
    good = inherit([first_label(*b) for b in blocks], [b[2] for b in blocks])
    return "\n\n".join(b[0] for b, g in zip(blocks, good) if g)


def extract(page: Column) -> Column:
    """Main text of a column of HTML pages; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return of.asNondeterministic()(F.coalesce(page, F.lit("")))
