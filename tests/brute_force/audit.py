import hashlib
from collections import defaultdict

from tests.brute_force.basics import (
    JsonEntries,
    get_latest_rows,
    distinct,
    normalize_text,
    prompt_tags,
    resolve_account_id,
    strict_object,
)
from tests.brute_force.privacy import PiiFinder, filter_pending_redaction, redact_call
from tests.helpers import group_rows

LICENCE_MARKER = "windows, the license got expired."


def filter_transcripts(files):
    return [
        file
        for file in distinct(files)
        if file["container"] == "transcripts" and ".json" in file["path"]
    ]


def read_transcript(file):
    """Parse a transcript file and return its script row and error code ("ok" if valid)."""
    batch_id = next(
        (part.replace("-", "") for part in file["path"].split("/") if len(part) > 30),
        None,
    )
    audio_id = file["path"].split("/")[-1].split(".")[0]
    document = strict_object(file["body"])
    phrases = document.get("combinedRecognizedPhrases") if document else None
    phrases = phrases if type(phrases) is list else None
    text_by_channel = {}
    for phrase in phrases or []:
        if isinstance(phrase, JsonEntries) and type(phrase.get("channel")) in (
            int,
            float,
        ):
            text_by_channel.setdefault(
                phrase.get("channel"), phrase.get("display") or None
            )
    source_details = document and document.get("details")
    checks = [
        (document is None, "invalid_json", "Invalid JSON"),
        (batch_id is None, "no_batch", "Batch id not found"),
        (
            phrases is None,
            "no_phrases",
            source_details if isinstance(source_details, str) else None,
        ),
        (1 not in text_by_channel, "no_agent", "Agent transcript not found"),
        (not text_by_channel.get(1), "empty_text", "Json is not in expected format"),
        (0 not in text_by_channel, "no_customer", "Customer transcript not found"),
        (not text_by_channel.get(0), "empty_text", "Json is not in expected format"),
        (
            LICENCE_MARKER in (text_by_channel.get(0) or "").lower(),
            "licence",
            LICENCE_MARKER,
        ),
        (True, "ok", None),
    ]
    _, error_code, details = next(check for check in checks if check[0])
    batch_key = (
        hashlib.md5(file["path"].encode()).hexdigest() if batch_id is None else batch_id
    )
    return {
        "script_id": f"{file['account_name']}_{batch_key}_{audio_id}",
        "account_name": file["account_name"],
        "batch_id": batch_id,
        "audio_id": audio_id,
        "agent_text": None if error_code == "licence" else text_by_channel.get(1),
        "customer_text": text_by_channel.get(0),
        "is_error": error_code != "ok",
        "details": details,
        "is_unauthenticated": text_by_channel.get(0)
        and "unauthenticated" in text_by_channel[0].lower(),
    }, error_code


def ingest(tables):
    seen_ids = {script["script_id"] for script in tables["scripts"]}
    scripts = []
    for file in sorted(
        filter_transcripts(tables["landing_files"]),
        key=lambda file: (file["path"], file["account_name"]),
    ):
        script, _ = read_transcript(file)
        if script["script_id"] not in seen_ids:
            seen_ids.add(script["script_id"])
            scripts.append(
                script
                | {
                    "account_id": resolve_account_id(
                        file["account_name"], tables["accounts"]
                    )
                }
            )
    return scripts


def prompt_tags_by_account(prompts):
    """Map each account id to `{(side, prompt id): tags}` for its enabled, parseable prompts."""
    tags_by_account = defaultdict(lambda: defaultdict(set))
    for prompt in prompts:
        side = normalize_text(prompt["verification_type"])
        tags = prompt_tags(prompt["prompt_text"])
        if prompt["is_enabled"] and side in ("agent", "customer") and tags:
            tags_by_account[prompt["account_id"]][side, prompt["prompt_id"]] |= tags
    return tags_by_account


def awaiting_evaluation(calls):
    return [
        c
        for c in calls
        if c["is_agent_redacted"]
        and c["is_customer_redacted"]
        and c["is_evaluated"] is False
    ]


def answers(calls, prompts):
    tags_by_account = prompt_tags_by_account(prompts)
    for call in calls:
        tags_by_prompt = tags_by_account[call["account_id"]]
        for (side, prompt_id), tags in tags_by_prompt.items():
            text = call[f"{side}_text"].lower()
            response_no = sum(
                other_side == side and other_id <= prompt_id
                for other_side, other_id in tags_by_prompt
            )
            for tag in tags:
                yield {
                    "script_id": call["script_id"],
                    "prompt_id": prompt_id,
                    "side": side,
                    "tag": tag,
                    "account_id": call["account_id"],
                    "response_no": response_no,
                    "status": "Yes" if tag.replace("_", " ") in text else "No",
                }


def verdicts(calls, tables):
    registered_tags = {normalize_text(row["tag"]) for row in tables["evaluation_tags"]}
    rubric = group_rows(
        tables["scenarios"],
        lambda row: (
            row["account_id"],
            normalize_text(row["verification_type"]),
            normalize_text(row["tag"]),
        ),
    )
    for answer in answers(calls, tables["prompts"]):
        side, _ = answer.pop("side"), answer.pop("response_no")
        if answer["tag"] in registered_tags:
            for scenario_id in {
                row["scenario_id"]
                for row in rubric[answer["account_id"], side, answer["tag"]]
            } - {None}:
                yield answer | {"verification_type": side, "scenario_id": scenario_id}


def scripts_after_ingestion(tables):
    return [
        *get_latest_rows(tables["scripts"], "created_at").values(),
        *[s | {"is_redacted": False} for s in ingest(tables)],
    ]


def audit(tables):
    finder = PiiFinder(tables["pii_terms"])
    calls = get_latest_rows(tables["redacted_calls"], "redacted_at")
    for script in filter_pending_redaction(scripts_after_ingestion(tables)):
        calls[script["script_id"]] = redact_call(script, finder) | {
            "is_evaluated": False
        }
    return list(verdicts(awaiting_evaluation(calls.values()), tables))
