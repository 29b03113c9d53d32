"""Labelled page layouts that the main-text model is trained on.

The layouts were written for this library. ``data-block`` marks an element as ``content`` or
``other``; the innermost mark counts. ``{w}``, ``{s}`` and ``{p}`` stand for a few words, a
sentence and a paragraph of made-up words.
"""

from __future__ import annotations

import random
import re

LABEL = "data-block"
COPIES = 12
LAYOUTS = (
    """<body><header data-block=other><a href=/>{w}</a><nav><ul><li><a href=/a>{w}</a><li><a href=/b>{w}</a><li><a href=/c>{w}</a></ul></nav></header>
    <main data-block=content><h1>{w}</h1><p>{p}<p>{p}<h2>{w}</h2><p>{s}<p>{p}</main>
    <aside data-block=other><h3>{w}</h3><p>{s}<p><a href=/d>{w}</a></aside><footer data-block=other><p>{s}</footer>""",
    """<body><div id=top-menu data-block=other><a href=/a>{w}</a> <a href=/b>{w}</a></div><div class=cookie-notice data-block=other><p>{s} {s}</p><button>{w}</button></div>
    <div id=content data-block=content><h1>{w}</h1><p>{p}</p><p>{s}</p><div class=ad data-block=other>{s}</div><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul></div>
    <div class=sidebar data-block=other><h4>{w}</h4><ul><li><a href=/x>{w}</a></li><li><a href=/y>{w}</a></li></ul></div><div id=footer data-block=other>{s}</div>""",
    """<body><nav data-block=other><a href=/a>{w}</a></nav><article data-block=content><h1>{w}</h1><p>{p}</p><p>{p}</p><blockquote>{s}</blockquote><p>{s}</p>
    <section id=comments data-block=other><h3>{w}</h3><div class=comment><p>{s}</p></div><div class=comment><p>{p}</p></div><form><label>{w}</label><textarea></textarea></form></section></article>
    <footer data-block=other><p>{s}</p><p><a href=/t>{w}</a></p></footer>""",
    """<body><div class=header data-block=other><p>{w}</p></div><div class=banner data-block=other><p>{p}</p></div><div class=post-content data-block=content><h2>{w}</h2><p>{p}</p><p>{p}</p><table><tr><td>{w}<td>{w}<tr><td>{s}<td>{w}</table></div>
    <div class=related-posts data-block=other><h3>{w}</h3><p><a href=/r>{s}</a></p><p><a href=/q>{s}</a></p></div><div class=comments data-block=other><p>{p}</p><p>{s}</p></div>""",
    """<body><table><tr><td data-block=other><a href=/a>{w}</a><br><a href=/b>{w}</a><br><a href=/c>{w}</a><td data-block=content><h1>{w}</h1><p>{p}<p>{p}<p>{p}</table><div data-block=other><a href=/l>{w}</a> {w}</div>""",
    """<body><header data-block=other><h2>{w}</h2></header><form data-block=other><p>{s}</p><input><button>{w}</button></form><section class=story data-block=content><h1>{w}</h1><p>{s}</p><p>{p}</p><p>{s}</p></section>
    <div class=newsletter data-block=other><h3>{w}</h3><p>{s}</p></div><div class=share data-block=other><a href=/f>{w}</a></div><footer data-block=other>{s}</footer>""",
    """<body><nav data-block=other><ul><li><a href=/a>{w}</a></li><li><a href=/b>{w}</a></li></ul></nav><div class=promo data-block=other>{s}</div><article data-block=content><h1>{w}</h1><p>{s}</p><p>{p}</p></article><footer data-block=other>{w} {s}</footer>""",
    """<body><div role=navigation class=menu data-block=other><a href=/a>{w}</a></div><div data-block=content><h1>{w}</h1><p>{p}</p><p>{p}</p><pre>{s}</pre><p>{p}</p></div><div data-block=other><a href=/a>{w}</a> <a href=/b>{w}</a></div><p data-block=other>{w}</p>""",
)


def labelled_pages(copies: int = COPIES, seed: int = 0) -> list[str]:
    """Every layout ``copies`` times, each with other words and lengths."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(("ka", "lo", "mi", "ren", "ta", "su", "vel", "o")) for _ in range(draw.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high)))
    sentence = lambda: words(3, 20).capitalize() + "."
    fill = {"w": lambda: words(1, 5), "s": sentence, "p": lambda: " ".join(sentence() for _ in range(draw.randint(1, 8)))}
    return [re.sub(r"\{(\w)\}", lambda m: fill[m[1]](), layout) for layout in LAYOUTS for _ in range(copies)]
