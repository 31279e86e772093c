"""Tests for obfuscated PII in German, French and Spanish. All test data is synthetic."""

from tallyhouse.llm.pii import redact_pii
from tests.llm.corpora import make_documents_df

OBFUSCATED_PII_CASES = {
    "Tel. plus vier neun drei null eins zwei drei vier fünf sechs sieben!": "Tel. [PHONE]!",
    "au +33 six un deux trois quatre cinq six sept zéro, merci": "au [PHONE], merci",
    "tarjeta Cuatro" + " uno" * 15 + " ya": "tarjeta [CARD] ya",
    "escribe a ana arroba ejemplo punto es hoy": "escribe a [EMAIL] hoy",
    "ana arroba ejemplo.es": "[EMAIL]",
    "à jean arobase exemple (point) fr.": "à [EMAIL].",
    "an uwe at beispiel punkt de": "an [EMAIL]",
}
NON_PII_TEXTS = [
    "we met at some point in time",
    "un punto de vista, uno dos tres",
    # This number would pass the Luhn check if "un" were parsed as a leading 1.
    "un 4111111111111110",
]


def test_redacts_obfuscated_pii_and_preserves_non_pii_text(spark):
    expected = OBFUSCATED_PII_CASES | {text: text for text in NON_PII_TEXTS}
    docs_df = make_documents_df(spark, list(enumerate(expected)))
    assert dict(docs_df.select("text", redact_pii("text")).collect()) == expected
