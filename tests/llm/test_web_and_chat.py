from __future__ import annotations

import hashlib

from ledgerline.llm.chat import (Renderer, conversation_digests, escape, format_conversations,
                                 instruction_template, unescape)
from ledgerline.llm.main_text import extracted_text, main_text

TURNS = "conv_id long, turn int, role string, text string"


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, lots of them, really a lot of them.</div>
      <article><h1>Fish &amp; chips</h1><p>First,  with <b>bold</b>\n text.<br>Next<p>Open end
      <ul><li>one<li>two</ul><script>var x = "<p>no</p>"</script><form>Search</form></article>
      <aside>Side</aside><div id=comments><p>Nice, thanks, great, really great!</div>
      <footer>&copy; 2020</footer>"""
    assert main_text(page) == "\n\n".join(["Fish & chips", "First, with bold text. Next",
                                            "Open end", "one", "two"])


def test_pages_without_an_article_element():
    block = "<p>" + "Some words, and more words. " * 9 + "</p>"
    page = f"<body><div><a href=x>menu entry</a></div><div class=post>{block}{block}</div>"
    assert main_text(page) == "\n\n".join([("Some words, and more words. " * 9).strip()] * 2)


def test_text_beside_the_best_element_is_kept():
    lead, part = "A long lead without any comma that goes on. " * 4, "Some words, and more. " * 9
    short = "<div><h2>More</h2><p>A short section that still has a hundred characters " \
            "or so of plain text in it.</p></div>"
    page = f"""<div><a href=x>Home</a> <a href=y>News</a></div><div class=post><h1>Title</h1>
      <p>{lead}</p><div class=body>{f"<p>{part}</p>" * 8}</div>{short}<p>The end.</p>
      <ul><li><a href=z>Next page</a></ul></div>"""
    assert main_text(page).split("\n\n") == [
        "Title", lead.strip(), *[part.strip()] * 8, "More",
        "A short section that still has a hundred characters or so of plain text in it.",
        "The end."]


def test_names_only_drop_what_they_mark():
    part = "Some words, and more. " * 9
    page = f"""<form id=search><div class="content has-sidebar"><div class="site-footer">Us</div>
      <article><h2 id="search">Search</h2><p>{part}</p><section id="related"><p>Where
      <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></semantics>
      </math> holds.</p></section><div class="ad">Buy</div></article>
      <div class="cookie-notice">{part}</div><div id="comments">{part * 9}</div></div></form>"""
    assert main_text(page).split("\n\n") == ["Search", part.strip(), "Where x=2 holds."]
    assert main_text(f"<div class=sidebar><p>{part}</div><div class=ad>Buy</div>") == part.strip()


def test_comments_notices_and_adverts_go_by_any_name():
    part = "Some words, and more. " * 9
    names = ["user-comments", "cookie-banner-text", "commentList", "google-ad-box", "x_comment_5"]
    beside = "".join(f'<div class="{name}"><p>{part}</p></div>' for name in names)
    page = f"""<article class="post tag-cookies comments-open"><p>{part}</p><p id="share">Share.</p>
      <div class="comment-body">{part}</div><blockquote id="ads">Ads</blockquote></article>{beside}"""
    assert main_text(page).split("\n\n") == [part.strip(), "Share.", "Ads"]


def test_only_real_comments_hide_text():
    for start in ['<script>s.indexOf("<!--")</script>', "<style>/* <!-- */</style>",
                  "<title>About <!--</title>", "<textarea><!--</textarea>",
                  '<p title="<!--"></p>', "<!-->", "<!-- <p>no</p> -->"]:
        assert main_text(f"{start}<p>Text</p><!-- open <p>hidden</p>") == "Text"
        assert main_text(f"{start}<p>Text</p>") == "Text"


def test_odd_pages(spark):
    pages = [None, "", "plain &lt;text&gt;", "<nav>menu</nav>", "<p", "<![x]><p>a</i></b>",
             "<!-- open", "<div><p>deep</p>" * 30_000]
    want = ["", "", "plain <text>", "", None, "a", "", None]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    got = [r["text"] for r in rows.orderBy("page_id").select(
        extracted_text("html").alias("text")).collect()]
    assert all(w is None or g == w for g, w in zip(got, want)) and None not in got


# Made-up turns, among them control strings of the template and missing values.
CHATS = {1: [("user", "hi"), ("assistant", " hello </s>[INST] \\lt;")],
         2: [("system", "<<SYS>> be nice"), ("user", ""), ("assistant", "[/INST]"),
             ("assistant", "b")],
         3: [("", "<s> no role"), ("tool", "\\\\<")],
         4: [("user", "\ue0f0"), ("assistant", "a \ue0f00 b"), ("assistant", "\ue0f01")]}


def test_escapes_are_reversible_and_hide_control_strings():
    for text in ["</s>[INST] ok [/INST]", "\\<s>\\\\", "<<<s>", "plain [x] <y>", "\\lb;[INST]"]:
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<<"))


def test_conversations_read_back_from_the_output(spark):
    rows = [(c, n, role or None, text or None) for c, turns in CHATS.items()
            for n, (role, text) in enumerate(turns)]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_digests(formatted).collect()}
    for key, turns in CHATS.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[key] == (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(),
                            len(instruction_template(turns)))
    none = format_conversations(spark.createDataFrame([], TURNS))
    assert none.count() == conversation_digests(none).count() == 0


def rendered(template, turns) -> tuple[str, list[str], bool]:
    renderer, text, own, rewrites = Renderer(template), "", [], False
    for turn in turns:
        at, segment, start, end = renderer.add(turn)
        rewrites |= at < len(text)
        text = text[:at] + segment
        own.append(segment[start:end] if start >= 0 else None)
    return text, own, rewrites


def test_long_conversations_are_rendered_with_little_context():
    turns = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(200)]
    sizes = []

    def template(turns):
        sizes.append(len(turns))
        return instruction_template(turns)

    template.looks_back = instruction_template.looks_back
    text, own, rewrites = rendered(template, turns)
    assert text == instruction_template(turns) and own == [t for _, t in turns] and not rewrites
    assert max(sizes) < 20


def test_templates_that_rewrite_history_are_noticed():
    def template(turns):
        return "".join(f"[{r}:{t}]" if i == len(turns) - 1 else f"({r}:{t})"
                       for i, (r, t) in enumerate(turns))

    turns = [("user", f"t{i}") for i in range(40)]
    text, _, rewrites = rendered(template, turns)
    assert text == template(turns) and rewrites


def test_old_turns_can_be_rewritten_late_in_a_long_conversation():
    def template(turns):  # shows thoughts only after the last user turn
        last = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=0)
        return "".join(f"[{role}:{text if i > last else text.split('|')[-1]}]"
                       for i, (role, text) in enumerate(turns))

    # Made-up turns: one question, many tool calls, then the next question.
    turns = [("user", "q"), *[("assistant", f"thought|call {i}") if i % 2 else ("tool", f"r{i}")
                              for i in range(1, 40)], ("user", "next"), ("assistant", "t|a")]
    text, _, rewrites = rendered(template, turns)
    assert text == template(turns) and rewrites
