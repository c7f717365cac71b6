"""Labelled example pages in many layouts, to train the extraction of main text.

The pages are made up from rules: names that sites give to the parts of a page, put
together at random around random words.
"""

from __future__ import annotations

import random

# Tag and class of what holds an article, and of what surrounds or interrupts it.
ARTICLES = ["article", "main", "article post", "div content", "div main-content", "div post-body", "div entry-content",
            "section story", "div article-text", "td content", "div text", "main page"]
OTHERS = {
    "links": ["nav", "nav menu", "div menu", "div navigation", "ul nav", "div breadcrumbs", "div related", "div tags",
              "div share", "div social", "aside related", "header", "div pagination", "div toc"],
    "text": ["header", "header site-header", "div header", "footer", "footer site-footer", "div footer", "div copyright",
             "aside", "aside sidebar", "div sidebar", "div widget", "div ad", "div ads", "div advert", "div advertisement",
             "aside ad", "div sponsored", "div promo", "div banner", "div notice", "div cookie-notice", "div cookie",
             "div consent", "div popup", "div alert", "form", "form search", "form newsletter", "div subscribe",
             "div login", "div comments", "section comments", "div comment", "ol comment-list", "article comment",
             "div replies", "div disqus"],
}
# Classes that say how an article looks; they name parts that lie elsewhere.
LOOKS = ["no-sidebar", "has-comments", "with-menu", "has-footer", "no-ads", "hide-share"]
INSIDE = ["div ad", "aside", "aside ad", "div advert", "div share", "div related", "div comments", "section comments",
          "div notice", "form newsletter", "div sponsored", "footer", "header meta", "nav"]


def _words(chance: random.Random, count: int) -> str:
    found = ["".join(chance.choices("aeiounrtsldmé", k=chance.randint(1, 9))) for _ in range(count)]
    return " ".join(found).capitalize() + chance.choice([".", ".", ".", "", "!", "?"])


def _open(part: str, chance: random.Random) -> tuple[str, str]:
    tag, _, name = part.partition(" ")
    return f'<{tag} {chance.choice(["class", "class", "id"])}="{name}">' if name else f"<{tag}>", f"</{tag}>"


def _part(part: str, links: bool, chance: random.Random) -> tuple[str, list[bool]]:
    start, end = _open(part, chance)
    count = chance.randint(1, 6) if links else chance.randint(1, 3)
    if links:
        items = [f'<li><a href="/x">{_words(chance, chance.randint(1, 5))}</a></li>' for _ in range(count)]
        return f"{start}<ul>{''.join(items)}</ul>{end}", [False] * count
    if chance.random() < 0.3:
        return f"{start}{_words(chance, chance.randint(1, 40))}{end}", [False]
    return start + "".join(f"<p>{_words(chance, chance.randint(1, 40))}</p>" for _ in range(count)) + end, [False] * count


def _item(chance: random.Random) -> str:
    """A line of an article, which may be a link as a whole or in part."""
    text, link = _words(chance, chance.choice([1, 3, 8, 20])), f'<a href="/y">{_words(chance, chance.randint(1, 6))}</a>'
    return chance.choice([text, text, link, f"{link} {text}", f"{text} {link}"])


def _article(chance: random.Random) -> tuple[str, list[bool]]:
    part = chance.choice(ARTICLES)
    start, end = _open(part + f" {chance.choice(LOOKS)}" * (" " in part and chance.random() < 0.2), chance)
    page, labels = [start], []
    if chance.random() < 0.8:
        page.append(f"<h1>{_words(chance, chance.randint(1, 10))}</h1>")
        labels.append(True)
    for _ in range(chance.randint(1, 9)):
        kind = chance.random()
        if kind < 0.12:
            items = [_item(chance) for _ in range(chance.randint(1, 6))]
            page.append(f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>")
            labels.extend([True] * len(items))
        elif kind < 0.2:
            cells = [_words(chance, chance.randint(1, 4)) for _ in range(2 * chance.randint(1, 4))]
            rows = [f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in zip(cells[::2], cells[1::2])]
            page.append(f"<table>{''.join(rows)}</table>")
            labels.extend([True] * len(cells))
        else:
            tag = chance.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "div"])
            text = _item(chance) if chance.random() < 0.15 else _words(chance, chance.choice([1, 3, 8, 20, 60, 120]))
            page.append(f"<{tag}>{text}</{tag}>")
            labels.append(True)
        if chance.random() < 0.08:
            part, own = _part(chance.choice(INSIDE), chance.random() < 0.3, chance)
            page.append(part)
            labels.extend(own)
    return "".join(page) + end, labels


def example_pages(count: int = 600, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """Pages, each with one label for every leaf block: whether it is main text."""
    chance = random.Random(seed)
    found = []
    for _ in range(count):
        kinds = [chance.choice(["links", "text"]) for _ in range(chance.randint(1, 7))]
        parts = [_part(chance.choice(OTHERS[kind]), kind == "links", chance) for kind in kinds]
        parts.insert(chance.randint(0, len(parts)), _article(chance))
        page = "".join(x for x, _ in parts)
        if chance.random() < 0.3:
            page = f'<div class="{chance.choice(["wrapper", "container", "page", "layout"])}">{page}</div>'
        found.append((f"<html><head><title>x</title></head><body>{page}</body></html>", [y for _, own in parts for y in own]))
    return found
