import json

import regex

from tests.helpers import group_rows, nulls_first


class JsonEntries(list):
    """A JSON object stored as `(key, value)` pairs in source order."""

    def get(self, key, default=None):
        return dict(self).get(key, default)


def normalize_text(text):
    return None if text is None else text.strip(" ").lower()


def words(text):
    return regex.findall(r"\P{White_Space}+", text)


def strip(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def resolve_account_id(name, accounts):
    return min(
        (
            a["account_id"]
            for a in accounts
            if (a["account_name"] or "").lower() == name.lower()
        ),
        default="-1",
    )


def get_latest_rows(rows, timestamp_col):
    groups = group_rows(rows, lambda row: row["script_id"])
    return {
        key: max(
            group, key=lambda row: nulls_first((row[timestamp_col], *row.values()))
        )
        for key, group in groups.items()
    }


def get_current_verdicts(verdicts):
    enabled_by_key = group_rows(
        [row for row in verdicts if row["is_enabled"]],
        lambda row: (row["account_id"], row["script_id"], normalize_text(row["tag"])),
    )
    return {
        key: max(group, key=lambda row: (row["updated_at"], row["verdict_id"]))
        for key, group in enabled_by_key.items()
    }


def distinct(rows):
    return list({tuple(row.values()): row for row in rows}.values())


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, object_pairs_hook=JsonEntries, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, JsonEntries) else None


def lenient_object(text):
    """Parse a JSON object, allowing single-quoted strings and a trailing comma before the final brace."""
    if text is None:
        return None
    rewritten = []
    quote = None
    characters = iter(text)
    for char in characters:
        if quote is None and char in "'\"":
            quote, char = char, '"'
        elif char == quote:
            quote, char = None, '"'
        elif quote and char == "\\":
            escaped = next(characters, "")
            char = "'" if escaped == "'" else char + escaped
        elif quote and char == '"':
            char = '\\"'
        rewritten.append(char)
    return strict_object(
        regex.sub(r",([ \t\r\n]*\}[ \t\r\n]*)\Z", r"\1", "".join(rewritten))
    )


def prompt_tags(text):
    entries = lenient_object("{" + text.replace("{", "").replace("}", "") + "}")
    return None if entries is None else {normalize_text(key) for key, _ in entries}


def find_stage_entry(account, stage):
    entries = (account or {}).get("settings") or []
    return next(
        (
            entry
            for entry in entries
            if entry and entry["is_enabled"] and entry["component_name"] == stage
        ),
        None,
    )


def text_parameter(entry, key):
    value = (entry and strict_object(entry["parameter_json"]) or JsonEntries()).get(key)
    return value if isinstance(value, str) else None
