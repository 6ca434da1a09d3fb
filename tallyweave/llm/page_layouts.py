"""Synthetic labelled pages for training the main-text extractor when a crawl has no labels.

Random text is rendered in common site layouts: semantic tags, descriptive class names, generic
containers or tables. Because each page is generated here, its ground-truth main text is known.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag (if any) and its common class or id names.
PARTS = {
    "header": ("header", "header site-header masthead top-bar branding hd head topbar"),
    "menu": (
        "nav",
        "nav navbar menu main-menu navigation breadcrumbs pagination tabs links",
    ),
    "notice": (
        "dialog",
        "cookie-banner cookies consent notice alert gdpr popup modal paywall disclaimer overlay",
    ),
    "advert": (
        None,
        "ad ad ads advert advertisement ad-slot sponsored promo banner adsbygoogle",
    ),
    "sidebar": ("aside", "sidebar side widget rail secondary aside popular trending"),
    "extras": (
        "aside",
        "share social related tags more-stories recommended byline meta toolbar",
    ),
    "comments": (
        None,
        "comments comment-list discussion responses replies reader-comments thread",
    ),
    "comment": (
        None,
        "comment comment-body reply user-comment comment-content comment-text",
    ),
    "form": ("form", "newsletter subscribe search login signup contact-form"),
    "footer": ("footer", "footer site-footer bottom colophon legal copyright ft foot"),
    "main": ("main", "main content primary main-content container"),
    "article": ("article", "article post entry story content blog-post text"),
    "body": (
        "section",
        "entry-content article-body post-body articleBody prose text body",
    ),
    "wrapper": (
        None,
        "page wrapper container layout has-sidebar with-comments site row",
    ),
}
_SYLLABLES = "an be co da el fi go hu in jo ka le mi no or pa qua re si tu ver".split()


class _PageGenerator:
    """Generates one random page, accumulating the article's text blocks in ``main_text``."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.style = self.pick(
            ["semantic"] * 4 + ["named"] * 4 + ["unnamed", "tabular"]
        )
        self.main_text: list[str] = []

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        words = (
            "".join(self.random.choices(_SYLLABLES, k=1 + n % 3)) for n in range(count)
        )
        return " ".join(words).capitalize()

    def prose(self, max_words: int = 60) -> str:
        return self.words(self.pick([1, 8, 8]), max_words) + "." * self.maybe(0.85)

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(self, kind: str, content: str) -> str:
        tag, names = PARTS[kind]
        attribute = f' {self.pick(["class", "id"])}="{self.pick(names.split())}"'
        if tag and (kind == "form" or self.style == "semantic" and kind != "notice"):
            if self.maybe(0.85):
                return f"<{tag}{attribute * self.maybe(0.3)}>{content}</{tag}>"
        if self.style in ("unnamed", "tabular") and kind not in (
            "advert",
            "notice",
            "extras",
        ):
            attribute = f' class="{self.words(1, 1)}"' * self.maybe(0.5)
        tag = self.pick(["div"] * 6 + ["section"])
        return f"<{tag}{attribute}>{content}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        item_template = self.pick(
            ["<li>{}</li>", "<li>{}</li>", "<li>{}", "{} | ", "<p>{}</p>"]
        )
        link_template = item_template.format('<a href="/">{}</a>')
        links = self.several(
            lambda: link_template.format(self.words(1, max_words)), 2, 7
        )
        return f"<ul>{links}</ul>" if "<li>" in item_template else links

    def blurb(self, max_words: int = 40) -> str:
        return self.pick(["{}", "<p>{}</p>"]).format(self.prose(max_words))

    def teasers(self, link_probability: float, max_words: int) -> str:
        return self.links(8) if self.maybe(link_probability) else self.blurb(max_words)

    def heading(self) -> str:
        level = self.random.randint(2, 4)
        return f"<h{level}>{self.words(1, 4)}</h{level}>" * self.maybe(0.6)

    def comment(self) -> str:
        author = f"<div><b>{self.words(1, 2)}</b></div>" * self.maybe(0.6)
        content = author + self.several(lambda: f"<p>{self.prose(120)}</p>", 1, 2)
        content += '<a href="#">Reply</a>' * self.maybe(0.3)
        variants = [
            self.part("comment", content),
            f"<article>{content}</article>",
            content,
        ]
        return self.pick([variants[0], *variants])

    def clutter(self, kind: str) -> str:
        logo = self.pick(["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"])
        builders = {
            "header": lambda: logo.format(self.words(1, 3))
            + self.blurb(12) * self.maybe(0.5),
            "menu": self.links,
            "notice": lambda: self.blurb() + "<button>OK</button>" * self.maybe(0.5),
            "advert": lambda: self.blurb(70),
            "sidebar": lambda: self.several(
                lambda: self.heading() + self.teasers(0.5, 90), 1, 3
            ),
            "extras": lambda: self.heading() + self.teasers(0.7, 15),
            "comments": lambda: self.heading() + self.several(self.comment, 1, 6),
            "form": lambda: f"{self.blurb(20)}<label>{self.words(1, 3)}</label><button>Go</button>",
            "footer": lambda: (
                "&copy; " * self.maybe(0.5)
                + self.blurb(70)
                + self.links() * self.maybe(0.4)
            ),
        }
        if kind == "hidden":
            return f'<div style="display:none">{self.blurb()}</div>'
        if kind in ("advert", "notice") and self.maybe(0.15):
            return f'<p class="{self.pick(PARTS[kind][1].split())}">{self.prose()}</p>'
        return self.part(kind, builders[kind]())

    def some(self, **probabilities: float) -> str:
        return "".join(
            self.clutter(kind) for kind, p in probabilities.items() if self.maybe(p)
        )

    def content(self, template: str, text: str) -> str:
        self.main_text.append(text)
        first_word, space, rest = text.partition(" ")
        markup = self.pick(
            ["{}"] * 5 + ["<b>{}</b>", '<a href="/">{}</a>' if rest else "{}"]
        )
        return template.format(markup.format(first_word) + space + rest)

    def passage(self, paragraph_template: str) -> str:
        def items(template: str, max_words: int) -> str:
            return self.several(
                lambda: self.content(template, self.words(1, max_words)), 2, 4
            )

        builders = [
            lambda: self.content(
                self.pick(["<h2>{}</h2>", "<h3>{}</h3>"]), self.words(1, 8)
            ),
            lambda: self.pick(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                items("<li>{}</li>", 25)
            ),
            lambda: self.content("<blockquote><p>{}</p></blockquote>", self.prose()),
            lambda: self.content(
                self.pick(["<pre>{}</pre>", "<h4>{}</h4>"]), self.words(2, 20)
            ),
            lambda: self.content(
                "<figure><img><figcaption>{}</figure>", self.prose(15)
            ),
            lambda: f"<table><tr>{items('<th>{}', 3)}<tr>{items('<td>{}', 9)}</table>",
            lambda: self.clutter(self.pick(["advert", "advert", "notice", "hidden"])),
            lambda: self.clutter(self.pick(["advert", "extras", "form"])),
        ]
        if self.maybe(0.3):
            return self.pick(builders)()
        return self.content(paragraph_template, self.prose(200))

    def article(self, title: str) -> str:
        headline_templates = ["<h1>{}</h1>"] * 5 + [
            "<header><h1>{}</h1></header>",
            "<h2>{}</h2>",
        ]
        headline = (
            self.content(self.pick(headline_templates), title)
            if self.maybe(0.88)
            else ""
        )
        paragraph_template = self.pick(["<p>{}</p>"] * 5 + ["<p>{}", "<div>{}</div>"])
        body = self.several(
            lambda: self.passage(paragraph_template), 1, self.pick([1, 3, 8, 16])
        )
        body = self.part("body", body) if self.maybe(0.3) else body
        has_descriptive_markup = self.style in ("semantic", "named")
        trailer = self.some(
            extras=0.25, footer=0.1, comments=0.15, menu=0.05, sidebar=0.05
        )
        body += trailer * has_descriptive_markup
        if self.maybe(0.1):
            return headline + self.part("article", body)
        return self.part(
            "article", self.some(menu=0.05) + headline + self.some(extras=0.1) + body
        )

    def html(self) -> str:
        title = self.words(1, 14) + "." * self.maybe(0.3)
        top = self.some(notice=0.3, header=0.6, menu=0.9, advert=0.4, form=0.1)
        main_column = self.article(title) if self.maybe(0.96) else ""
        main_column += self.some(extras=0.2, advert=0.2, comments=0.4, form=0.2)
        main_column = self.part("main", main_column) if self.maybe(0.4) else main_column
        columns = [self.some(sidebar=0.15), main_column, self.some(sidebar=0.4)]
        if self.style == "tabular":
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        body = top + "".join(columns) + self.some(footer=0.9, notice=0.2)
        body = self.part("wrapper", body) if self.maybe(0.3) else body
        body = f"<form>{body}</form>" if self.maybe(0.02) else body
        page_title = self.pick(
            [title, title, f"{title} | {self.words(1, 2)}", self.words(1, 5)]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )


def labelled_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n\n".join(generator.main_text)


def generate_labelled_pages(spark: SparkSession, num_pages: int = 1000) -> DataFrame:
    """Generate a deterministic DataFrame of (html, main_text) rows."""
    html, main_text = zip(*map(labelled_page, range(num_pages)))
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))
