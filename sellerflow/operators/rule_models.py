"""Deterministic rule-based models that stand in for neural ones.

Each ``*_model`` function is a loader (see ``operators.models``): it returns a batch function over a pandas
frame. They need no weights or network, answer from their inputs alone (so a rerun task gets the same
answer) and read whole texts of any length. They are not equivalent to neural models; they let the jobs run
end to end and give the tests exact expectations. Callers plug real models in through the same loaders.
"""

from __future__ import annotations

import json
import re

import pandas as pd

_WORD = re.compile(r"[^\W_](?:[\w'’-]*[^\W_])?")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")

# Sentiment lexicon: positive and negative cue words (it, en, de, fr, es), lower case.
POSITIVE_WORDS = {
    "ottimo", "ottima", "eccellente", "perfetto", "perfetta", "bello", "bella", "elegante", "resistente",
    "comodo", "comoda", "affidabile", "qualità", "garantito", "great", "excellent", "perfect", "beautiful",
    "durable", "reliable", "comfortable", "elegant", "quality", "best", "love", "premium", "gut", "schön",
    "hervorragend", "bequem", "excellent", "parfait", "beau", "belle", "élégant", "excelente", "perfecto",
    "bonito", "cómodo",
}
NEGATIVE_WORDS = {
    "difettoso", "rotto", "scadente", "pessimo", "lento", "fragile", "problema", "bad", "poor", "broken",
    "defective", "cheap", "slow", "fragile", "problem", "worst", "schlecht", "kaputt", "mauvais", "cassé",
    "malo", "roto",
}
EU_COUNTRIES = {"IT", "DE", "FR", "ES", "AT", "BE", "NL", "PT", "IE", "GR", "PL", "SE", "DK", "FI"}


def words(text: str) -> list[str]:
    return _WORD.findall(text or "")


def _prompt_field(prompt: str, name: str) -> str:
    for line in (prompt or "").splitlines():
        line = line.strip()
        if line.startswith(name + ":"):
            return line[len(name) + 1:].strip()
    return ""


def _prompt_name(prompt: str) -> str:
    """Product name of a title prompt: its ``Product:`` line, or the text after ``optimize title for <c>:``."""
    name = _prompt_field(prompt, "Product")
    if not name and (prompt or "").startswith("optimize title for "):
        name = prompt.split(": ", 1)[1].strip() if ": " in prompt else ""
    return name


def title_model():
    """Title from the prompt: the product name, then its features."""

    def generate(frame: pd.DataFrame) -> list[str]:
        out = []
        for prompt in frame["prompt"]:
            name = _prompt_name(prompt)
            feats = [f.strip() for f in _prompt_field(prompt, "Features").split(",") if f.strip()]
            out.append(f"{name} - {', '.join(feats)}" if feats and name else name)
        return out

    return generate


def description_model():
    """Extractive description: echoes the prompt, then all sentences of the source text."""

    def generate(frame: pd.DataFrame) -> list[str]:
        out = []
        for prompt, source in zip(frame["prompt"], frame["source"]):
            sentences = [s for s in _SENTENCE_END.split((source or "").strip()) if s]
            out.append(f"{prompt}\n{' '.join(sentences)}")
        return out

    return generate


def entity_model():
    """Entities of a text with a score: capitalised words and words with digits score high.

    An empty text is an error, as for a tokenizer that gets no tokens.
    """

    def extract(frame: pd.DataFrame) -> list[list[dict]]:
        out = []
        for text in frame["text"]:
            if text is None or not text.strip():
                raise ValueError("empty input text")
            ents = []
            for w in words(text):
                if w[0].isupper() or any(ch.isdigit() for ch in w):
                    score = 0.95
                elif len(w) >= 8:
                    score = 0.85
                else:
                    score = 0.4
                ents.append({"word": w, "score": score})
            out.append(ents)
        return out

    return extract


def sentiment_model():
    """Lexicon sentiment: POSITIVE unless negative cue words outnumber positive ones; score in [0.5, 1]."""

    def classify(frame: pd.DataFrame) -> list[dict]:
        out = []
        for text in frame["text"]:
            toks = [w.lower() for w in words(text)]
            pos = sum(t in POSITIVE_WORDS for t in toks)
            neg = sum(t in NEGATIVE_WORDS for t in toks)
            label = "NEGATIVE" if neg > pos else "POSITIVE"
            score = 0.5 + 0.5 * abs(pos - neg) / (pos + neg) if pos + neg else 0.5
            out.append({"label": label, "score": round(score, 6)})
        return out

    return classify


def supplier_quotes(quantity: int, country: str) -> dict[str, tuple[float, int]]:
    """(cost, shipping days) per standard supplier for an order line."""
    eu = country.upper() in EU_COUNTRIES
    return {
        "amazon": (round(1.6 * quantity + (0.0 if eu else 5.0), 2), 2 if eu else 6),
        "cj": (round(8.0 + 1.0 * quantity, 2), 12),
        "eprolo": (round(3.0 + 1.2 * quantity, 2), 7),
    }


def supplier_model():
    """Supplier choice as a JSON reply: the cheapest quote. Without a product it answers in prose."""

    def choose(frame: pd.DataFrame) -> list[str]:
        out = []
        for prompt in frame["prompt"]:
            product = _prompt_field(prompt, "Product")
            if not product:
                out.append("I cannot choose a supplier without a product.")
                continue
            try:
                qty = max(int(float(_prompt_field(prompt, "Quantity"))), 1)
            except ValueError:
                qty = 1
            quotes = supplier_quotes(qty, _prompt_field(prompt, "Country"))
            name = min(quotes, key=lambda s: (quotes[s][0], s))
            cost, days = quotes[name]
            out.append(json.dumps({"supplier": name, "reason": "lowest quoted cost",
                                   "estimated_cost": cost, "shipping_days": days}))
        return out

    return choose


def default_models() -> dict:
    """Loader per task for the rule-based stand-ins."""
    return {"title": title_model, "description": description_model, "entities": entity_model,
            "sentiment": sentiment_model, "supplier": supplier_model}
