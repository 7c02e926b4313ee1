"""Italian stop words, stemming, readability and noun phrase extraction for the text checks."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    transform,
)

# Simple prepositions and their contractions with articles. They link the nouns in phrases such as
# "ritardo degli incassi".
PREPOSITIONS = frozenset("""
    di del dello della dell dei degli delle a al allo alla all ai agli alle da dal dallo dalla dall
    dai dagli dalle in nel nello nella nell nei negli nelle su sul sullo sulla sull sui sugli sulle
    con per tra fra
    """.split())

ARTICLES = frozenset("il lo la l i gli le un uno una".split())

# Remaining stop words: pronouns, conjunctions, auxiliaries and adverbs.
_OTHER_FUNCTION_WORDS = frozenset("""
    d che chi cui ci c ne si mi ti vi io noi voi lui lei loro
    mio mia suo sua nostro nostra nostri nostre questo questa questi queste quello quella quali
    ogni tutto tutta tutti tutte nessuno quanto e ed o ma se come quando perché mentre dove senza
    è sono siamo era essere ha hanno ho abbiamo avere può non più meno molto poco anche ancora già
    sempre mai solo almeno circa
    """.split())

STOP_WORDS = PREPOSITIONS | ARTICLES | _OTHER_FUNCTION_WORDS

# Modifiers that precede a noun, as in "vecchio gestionale" or "fine mese".
_LEADING_ADJECTIVES = "(?:vecchi|nuov|scars|tropp|cattiv|piccol|grand)[aeio]?"
_LEADING_NOUNS = "fine|inizio|metà"

# Adjectives that follow a noun, limited to forms that can be distinguished from verbs.
_TRAILING_ADJECTIVES = (
    r"\p{L}{3,}(?:al[ei]|il[ei]|ic[oi]|iche|ivo|ario)|prime|umane|chiave"
)

# The form's option labels are in English, so map their keywords to related Italian terms.
GLOSSARY = {
    "abroad": "estero export",
    "audits": "controllo qualità",
    "budget": "budget cassa margine",
    "buyers": "cliente reclamo",
    "computing": "gestionale informatica software",
    "facts": "dato informazione risultato",
    "faster": "tempo ritardo efficienza",
    "figures": "dato numero stima risultato",
    "floor": "produzione macchina impianto lavorazione",
    "habits": "abitudine cambiamento",
    "offer": "offerta qualità servizio",
    "people": "personale tecnico turno ricambio",
    "prices": "prezzo listino",
    "promotion": "promozione marketing",
    "repairs": "assistenza manutenzione reclamo",
    "rivals": "concorrenza",
    "sell": "vendita crescita",
    "selling": "vendita listino offerta",
    "shipping": "consegna spedizione",
    "shocks": "imprevisto crisi",
    "spend": "costo spesa scarto",
    "staff": "personale",
    "stores": "magazzino",
    "teams": "reparto passaggio",
    "tools": "strumento gestionale",
    "training": "formazione competenza",
    "treasury": "cassa incasso contabilità",
}

_FINAL_VOWELS = "aeioàèéìò"
_SENTENCE_PATTERN = r"\p{L}[^.!?…\n]*+"


def extract_content_stems(words: Column) -> Column:
    """Return distinct stems, dropping stop words and final vowels that mark gender and number."""
    content_words = F.filter(words, lambda word: ~word.isin(sorted(STOP_WORDS)))
    return array_distinct(
        transform(content_words, lambda w: rtrim(w, lit(_FINAL_VOWELS)))
    )


def get_label_stems(label: str) -> list[str]:
    """Return the stems of an option label's words and their Italian glossary translations."""
    words = [
        word
        for word in re.findall(r"[^\W\d]{4,}", label.lower())
        if word not in STOP_WORDS
    ]
    translations = (term for word in words for term in GLOSSARY.get(word, "").split())
    return sorted({word.rstrip(_FINAL_VOWELS) for word in (*words, *translations)})


def gulpease_index(text: Column, words: Column) -> Column:
    """Compute the Gulpease readability index (Lucisano and Piemontese, 1988), clamped to 0-100.

    Text scoring below 40 is difficult for readers with a secondary school diploma.
    """
    num_sentences = regexp_count(text, lit(_SENTENCE_PATTERN))
    num_letters = length(array_join(words, ""))
    score = 89 + (300.0 * num_sentences - 10.0 * num_letters) / greatest(
        size(words), lit(1)
    )
    return greatest(least(score, lit(100.0)), lit(0.0))


def extract_noun_phrases(text: Column) -> Column:
    """Phrases such as "ritardo degli incassi" or "copia manuale dei dati", in lower case.

    A phrase is a noun after an article or at the start of a clause, with a second noun tied to it
    by a preposition or with an adjective before it. It takes along adjectives and further
    genitives, so that it is never cut short. Phrases do not overlap or cross punctuation.
    """
    word = rf"(?!(?:{_regex_alternation(STOP_WORDS)})\b)\p{{L}}{{3,}}+"
    noun = rf"(?:(?:{_LEADING_NOUNS}) )?{word}(?: (?:{_TRAILING_ADJECTIVES})\b)?"

    def build_complement(prepositions: Iterable[str]) -> str:
        return rf" (?:{_regex_alternation(prepositions)})[ '’](?:(?:{_regex_alternation(ARTICLES)})[ '’])?{noun}"

    # Exclude forms of "con" and "in", which introduce manner or time rather than a topic.
    topic_prepositions = {
        word for word in PREPOSITIONS if not word.startswith(("con", "in", "ne"))
    }
    genitives = (word for word in PREPOSITIONS if word.startswith(("di", "de")))
    complements = (
        f"{build_complement(topic_prepositions)}(?:{build_complement(genitives)})*"
    )
    left_boundary = rf"(?:\b(?:{_regex_alternation(ARTICLES | topic_prepositions)})[ '’]|^|[^\p{{L}} ] ?)"
    phrase = f"{word}(?: {word})?{complements}|{_LEADING_ADJECTIVES} {noun}"
    normalized_text = regexp_replace(lower(text), r"\h++", " ")
    return regexp_extract_all(normalized_text, lit(f"(?U){left_boundary}({phrase})"), 1)


def _regex_alternation(alternatives: Iterable[str]) -> str:
    return "|".join(sorted(alternatives))
