import regex

from tests.helpers import group_rows

PII_PATTERNS = {
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "URL": r"https?://[^\t-\r\x20<>]+",
    "IP_ADDRESS": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
    "PHONE_NUMBER": r"(?:\+1 )?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    "DATE_TIME": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "NUMBER": r"\p{Nd}+",
}
_PII_REGEX = regex.compile(
    "|".join(
        f"(?P<{entity_type}>{pattern})" for entity_type, pattern in PII_PATTERNS.items()
    )
)


class PiiFinder:
    """Detect PII by trying the regex patterns and dictionary terms at every position in a text."""

    def __init__(self, terms):
        valid_terms = [row for row in terms if row["term"] not in ("", "Mm")]
        valid_terms.sort(key=lambda row: (-len(row["term"]), row["entity_type"]))
        self.by_start = group_rows(valid_terms, lambda row: row["term"][0])

    def find(self, text):
        """Return a `(start, end, entity type)` span for each PII match."""
        spans, pos, text = [], 0, text or ""
        placeholder_offsets = {
            index
            for match in regex.finditer("<[A-Z_]+>", text)
            for index in range(*match.span())
        }
        next_match = _PII_REGEX.search(text)
        while pos < len(text):
            if next_match and next_match.start() < pos:
                next_match = _PII_REGEX.search(text, pos)
            span = (
                (pos, next_match.end(), next_match.lastgroup)
                if next_match and next_match.start() == pos
                else None
            )
            if text[pos] in self.by_start and (span is None or span[2] == "NUMBER"):
                span = self._term_at(text, pos, placeholder_offsets) or span
            spans += [span] if span else []
            pos = span[1] if span else pos + 1
        return spans

    def _term_at(self, text, pos, placeholder_offsets):
        if pos and text[pos - 1].isalpha():
            return None
        for row in self.by_start[text[pos]]:
            if text.startswith(row["term"], pos):
                end = pos + len(row["term"])
                if not text[end : end + 1].isalpha() and placeholder_offsets.isdisjoint(
                    range(pos, end)
                ):
                    return pos, end, row["entity_type"]
        return None

    def redact(self, text):
        while spans := self.find(text):
            text = replace(text, spans)
        return text


def replace(text, spans):
    for start, end, entity_type in reversed(spans):
        text = f"{text[:start]}<{entity_type}>{text[end:]}"
    return text


def redact_call(script, finder):
    call = {"script_id": script["script_id"], "account_id": script["account_id"]}
    call |= {
        f"{side}_text": finder.redact(script[f"{side}_text"] or "")
        for side in ("agent", "customer")
    }
    call |= {
        f"is_{side}_redacted": script[f"{side}_text"] is not None
        for side in ("agent", "customer")
    }
    return call | {"is_unauthenticated": script["is_unauthenticated"]}


def filter_pending_redaction(scripts):
    return [
        script
        for script in scripts
        if not script["is_error"] and not script["is_redacted"]
    ]
