"""Detect boilerplate from HTML tags, ARIA roles and keywords in class names and ids.

Tags and roles have a fixed meaning. A keyword is only a hint: `share` may name a row of buttons, or
a section on market share. A hint lowers an element's score, but never removes text by itself.
"""

import re

# Tags and roles that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)

# Boilerplate hint levels for a name: no match, a keyword among unrelated words, a full match on
# keywords that could also be an article's topic, or an unambiguous full match.
UNMARKED, MENTIONED, TOPICAL, NAMED = range(4)
HINT_WEIGHTS = (1, 1 / 4, 1 / 16, 1 / 16)

# Boilerplate keywords, ambiguous keywords that are just as often an article's topic, and filler
# words that can accompany either in a name.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comentarios comment commentaires comments disqus footer header "
    "kommentare masthead modal nav navbar pagination popup promo replies sidebar sponsored".split()
)
_SUBJECT_WORDS = frozenset(
    "consent cookie cookies discussion menu navigation newsletter notice related responses share "
    "social sponsor subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post section story".split())
_FILLER_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box buttons container content form inline left links list main "
    "page posts reader right site slot stories thread top unit user widget wrap wrapper".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def get_boilerplate_hint(name: str, is_inline: bool) -> int:
    """Return the hint level of a class or id. An inline "comment" is likely code, so is ignored."""
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    if words & _ARTICLE_WORDS:
        words.discard("header")
    matched_keywords = (
        words & _ADVERT_WORDS
        if is_inline
        else words & _BOILERPLATE_WORDS | words & _SUBJECT_WORDS
    )
    if not matched_keywords:
        return UNMARKED
    if not words - matched_keywords <= _FILLER_WORDS:
        return MENTIONED
    return NAMED if matched_keywords & _BOILERPLATE_WORDS else TOPICAL
