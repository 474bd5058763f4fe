"""Line-first quality rules: clean each document line by line, then judge what is left.

Lines that are shouted, full of symbols, repetitive, navigation, legal
boilerplate, mere punctuation or endless without a sentence end are removed. A document that loses too much of its text that way is
rejected, as is one that is very short or repeats itself. DataFrame expressions
only, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import WHITESPACE, table, with_text

SYMBOLS = "#*$%&|<>"
#: Phrases of legal and site boilerplate, in lower case.
BOILERPLATE = (
    r"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)"
    r"|accept (?:all )?cookies|subscribe to our newsletter|copyright (?:©|\(c\))|enable javascript"
)
#: Entries of site menus, in lower case.
MENU_WORDS = (
    r"home(?:page)?|start|menu|news|blog|products?|services?|support|help|faqs?|about(?: us)?|contact(?: us)?|search|log ?in|log ?out|sign (?:in|up|out)|register"
    r"|my account|account|cart|basket|checkout|shop|store|careers|jobs|press|site ?map|privacy|imprint|archive|downloads?|forum|next|previous|back to top|skip to content"
    r"|startseite|produkte|hilfe|über uns|kontakt|suche|anmelden|abmelden|registrieren|warenkorb|datenschutz|impressum|archiv"
    r"|accueil|produits|aide|à propos|recherche|connexion|inscription|panier|boutique|mentions légales|plan du site"
    r"|inicio|noticias|productos|servicios|ayuda|contacto|buscar|iniciar sesión|registrarse|carrito|tienda|aviso legal"
)
#: Signs between the entries of a menu or a breadcrumb trail.
SEPARATOR = r"(?<=\s)[»›→▸•·|/>](?=\s)"
#: Marks that end a sentence. Thai, Lao, Khmer and Burmese do without and never lack one.
SENTENCE_END = r"[.!?…。！？؟۔।॥።։\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: A line that could be one entry of a menu: up to three words, the first one capitalised, without punctuation or digits.
ENTRY = r"^\s*+\p{Lu}[^\s\d.!?…:;,]*+(?:\s++[^\s\d.!?…:;,]++){0,2}+\s*+$"


def words_in(text: Column) -> Column:
    """The words of a text; white space alone has none."""
    for character in WHITESPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


#: Symbols in their usual places: amounts, shares, names such as R&D, headings, emphasis, and operators of code.
USUAL_SYMBOLS = (
    r"\$(?=\s?\d)|(?<=\d)\s?%|(?<=\p{L})&(?=\p{L})|(?<=\s)&(?=\s)|^\s*+#{1,6}(?=\s)|(?<!\S)#(?=[\p{L}\d])"
    r"|\*{1,2}[^\s*][^*]*+\*{1,2}|&&|\|\||[-=]>|<[-=]|<(?=\S[^<>]*+>)"
)


def count_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def is_menu(line: Column) -> Column:
    """Whether a line holds a whole menu: entries of two words or fewer on average
    between separators, or three known entries that make up half of it."""
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    trail = line.rlike(SEPARATOR) & (separators >= 2) & (F.size(words_in(line)) - separators <= 2 * (separators + 1))
    known = rf"(?<![\p{{L}}\d-])(?:{MENU_WORDS})(?![\p{{L}}\d-])"
    listed = (F.regexp_count(F.lower(line), F.lit(known)) >= 3) & (2 * F.length(F.regexp_replace(F.lower(line), known, "")) <= F.length(line))
    return (F.length(line) <= 200) & ~line.rlike("[.!?…:;«]") & (trail | listed)


def menu_lines(lines: Column) -> Column:
    """For every line "m" if it belongs to a menu with one entry a line, else another letter.

    A menu is a run of three entries or more, a quarter of them and at least two
    known ones; or of eight or more that no line with a colon introduces. Blank
    lines don't end a run.
    """
    def letter(line: Column) -> Column:
        short = F.length(line) <= 60
        return (
            F.when(F.btrim(line, F.lit(WHITESPACE)) == "", "b")
            .when(short & F.lower(line).rlike(rf"^\s*+(?:{MENU_WORDS})\s*+$"), "k")
            .when(short & line.rlike(ENTRY), "e")
            .when(line.rlike(r":\s*+$"), "c")
            .otherwise("x")
        )

    def verdict(run: Column) -> Column:
        known = F.length(F.regexp_replace(run, "[^k]+", ""))
        entries = F.length(F.regexp_replace(run, "[^ke]+", ""))
        menu = ((entries >= 3) & (known >= 2) & (4 * known >= entries)) | ((entries >= 8) & ~run.startswith("c"))
        return F.when(menu, F.regexp_replace(run, "[ke]", "m")).otherwise(run)

    letters = F.array_join(F.transform(lines, letter), "")
    runs = F.regexp_extract_all(letters, F.lit("c?[bke]+|[cx]"), F.lit(0))
    return F.split(F.array_join(F.transform(runs, verdict), ""), "")


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule. Blank lines never do."""
    letters, capitals = [F.length(F.regexp_replace(line, f"[^{kind}]++", "")) for kind in (r"\p{L}", r"\p{Lu}")]
    shouted = (F.length(line) >= 12) & line.rlike(r"^\P{Ll}*+$") & line.rlike(r"\p{Lu}") & (2 * capitals > letters)
    # Symbols where no word needs them: two or more, and a twelfth of what is written.
    odd = count_symbols(F.regexp_replace(line, USUAL_SYMBOLS, ""))
    written = F.length(F.regexp_replace(line, r"\s++", ""))
    decorated = line.rlike(f"[{SYMBOLS}].*[{SYMBOLS}]") & (odd >= 2) & (12 * odd >= written)
    repetitive = line.rlike(r"(?<!\S)(\S++)(?:\s++\1){5}(?!\S)")
    boilerplate = (F.length(line) <= 200) & F.lower(line).rlike(BOILERPLATE)
    # Marks alone, three or more; a single bracket or dash can belong to code or a list.
    marks = (F.length(F.btrim(line, F.lit(WHITESPACE))) >= 3) & line.rlike(r"^[\s\p{P}\p{Sm}\p{Sc}\p{Sk}]++$")
    endless = (F.length(line) >= 200) & ~line.rlike(SENTENCE_END) & (F.size(words_in(line)) >= 100)
    return shouted | decorated | repetitive | boilerplate | marks | endless | is_menu(line)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside any three-word window that occurs
    twice or more in ``words``.

    Each window's hash and position share one number; once sorted, equal windows
    are neighbours. Hashes are compared whole.
    """
    count = F.size("words")
    hashes = F.transform(F.slice("words", 1, count - 2), lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)))
    docs = docs.withColumn("hashes", F.when(count >= 3, hashes).otherwise(F.array().cast("array<long>")))
    docs = docs.withColumn("bits", F.length(F.bin(F.size("hashes"))))
    packed = F.transform("hashes", lambda h, k: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(k.cast("long")))
    docs = docs.withColumn("packed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(packed)))

    def hash_at(k: Column) -> Column:
        place = F.get("packed", k).bitwiseAND(F.call_function("shiftleft", F.lit(1), F.col("bits")).cast("long") - 1)
        return F.get("hashes", place.cast("int"))

    twice = F.filter("packed", lambda p, k: F.coalesce(hash_at(k) == hash_at(k + 1), F.lit(False)) | F.coalesce(hash_at(k) == hash_at(k - 1), F.lit(False)))
    docs = docs.withColumn("twice", twice)
    mask = F.call_function("shiftleft", F.lit(1), F.col("bits")).cast("long") - 1
    covered = F.flatten(F.transform("twice", lambda p: F.array(*[p.bitwiseAND(mask) + k for k in range(3)])))
    number = F.when(F.size("twice") > 0, F.size(F.array_distinct(covered))).otherwise(F.lit(0))
    return docs.withColumn("n_repeat_words", number.cast("long")).drop("hashes", "bits", "packed", "twice")


def judge(docs: DataFrame, most_lost: float = 0.3, least_words: int = 50) -> DataFrame:
    """Figures, verdict and cleaned text of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``lost`` (share of
    characters in removed lines), ``kept``, ``cleaned`` and ``others`` (the other
    columns of ``docs``). A null or empty text
    has no words and is rejected. Repeated rows are judged one by one; no rows
    give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    read = docs.select("doc_id", text.alias("text"), words_in(text).alias("words"), F.split(text, "\n").alias("lines"), others.alias("others"))
    read = repeated_words(read)
    # As an argument the letters are found once a document, inside the function they would be for every line.
    good = F.zip_with("lines", menu_lines(F.col("lines")), lambda line, letter: F.when((letter != "m") & ~line_fails(line), line))
    read = read.withColumn("good", F.array_compact(good))
    written = F.filter("lines", lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    characters = F.length(F.array_join("words", ""))
    read = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        characters.cast("long").alias("word_chars"),
        count_symbols(F.col("text")).cast("long").alias("n_symbols"),
        written.alias("written"),
        "n_repeat_words",
        (1 - (F.length(F.array_join("good", "")) / F.greatest(F.lit(1), F.length(F.array_join("lines", ""))))).alias("lost"),
        F.array_join("good", "\n").alias("cleaned"),
        "others",
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return read.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("written") - F.size(F.array_distinct("written"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        "lost",
        (~failed & (F.col("lost") <= most_lost)).alias("kept"),
        "cleaned",
        "others",
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, without their failing lines, in the columns of ``docs``.

    Each verdict passes through a generator of one row: a filter on it would
    else be moved below the steps that compute it and repeat their work.
    """
    judged = judge(docs)
    rows = judged.select(F.inline(F.array(F.struct("kept", "cleaned", "others"))))
    return with_text(rows.where("kept"), "cleaned", docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return judge(table(spark, base, "documents")).drop("cleaned", "lost", "others")
