from tests.brute_force.basics import (
    JsonEntries,
    distinct,
    normalize_text,
    lenient_object,
    resolve_account_id,
    strip,
)
from tests.helpers import group_rows


def sort_by_arrival(tables):
    return sorted(
        distinct(tables["model_responses"]),
        key=lambda row: (row["received_at"], row["response_id"]),
    )


def decode(payload):
    """Map each normalized tag to `(status, summary)`, or None if malformed, ordered by last occurrence."""
    decoded = {}
    for key, entry in lenient_object(payload) or []:
        result = entry.get("result") if isinstance(entry, JsonEntries) else None
        fields = lenient_object(result) if isinstance(result, str) else None
        field_values = [
            ["", *[v for k, v in fields or [] if keyword in k.lower()]][-1]
            for keyword in ("status", "summary")
        ]
        is_valid = fields is not None and all(
            isinstance(value, str) for value in field_values
        )
        decoded.pop(normalize_text(key), None)
        decoded[normalize_text(key)] = (
            tuple(map(strip, field_values)) if is_valid else None
        )
    return decoded


def _parse_prompt_id(value):
    if isinstance(value, str) and all(char in "0123456789" for char in value):
        value = int(value or 0)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def validate_response(response):
    """Return `(error code, None)` if the response is invalid, else `(None, (agent prompt id, customer prompt id))`."""
    id_entries = lenient_object(response["prompt_ids_json"])
    payload = lenient_object(response["payload"])
    if id_entries is None or payload is None:
        return "bad_json", None
    if not id_entries or not payload:
        return "empty", None
    prompt_ids = tuple(
        _parse_prompt_id(id_entries.get(f"{side}_prompts_id"))
        for side in ("agent", "customer")
    )
    return ("bad_prompt_ids", None) if None in prompt_ids else (None, prompt_ids)


def split(tables):
    """Split model responses into the latest verdict per key and a list of rejected records."""
    registered_tags = {normalize_text(row["tag"]) for row in tables["evaluation_tags"]}
    valid_scenarios = [
        row for row in tables["scenarios"] if row["scenario_id"] is not None
    ]
    rubric = group_rows(
        valid_scenarios, lambda row: (row["account_id"], normalize_text(row["tag"]))
    )
    prompts = group_rows(
        [
            row | {"prompt_text": normalize_text(row["prompt_text"])}
            for row in tables["prompts"]
            if row["verification_type"] is not None
        ],
        lambda row: (row["account_id"], normalize_text(row["verification_type"])),
    )
    verdicts, rejects = {}, []
    for response in sort_by_arrival(tables):
        (error_code, prompt_ids), account_id = validate_response(
            response
        ), resolve_account_id(response["account_name"], tables["accounts"])
        errors_by_tag = {None: error_code} if error_code else {}
        for tag, answer in ({} if error_code else decode(response["payload"])).items():
            matches = [
                (scenario["scenario_id"], prompt["prompt_id"])
                for scenario in rubric[account_id, tag]
                for prompt in prompts[
                    account_id, normalize_text(scenario["verification_type"])
                ]
                if prompt["prompt_id"] in prompt_ids and tag in prompt["prompt_text"]
            ]
            checks = {
                "bad_result": answer,
                "unregistered_tag": tag in registered_tags,
                "no_scenario": rubric[account_id, tag],
            }
            if failed_checks := [
                reason
                for reason, passed in (checks | {"no_prompt": matches}).items()
                if not passed
            ]:
                errors_by_tag[tag] = failed_checks[0]
                continue
            for scenario_id, prompt_id in matches:
                verdicts[response["script_id"], scenario_id, prompt_id] = {
                    "script_id": response["script_id"],
                    "scenario_id": scenario_id,
                    "prompt_id": prompt_id,
                    "status": answer[0],
                    "summary": answer[1],
                    "response_id": response["response_id"],
                    "updated_at": response["received_at"],
                }
        rejects += [
            {
                "response_id": response["response_id"],
                "tag": tag,
                "script_id": response["script_id"],
                "reason": reason,
            }
            for tag, reason in errors_by_tag.items()
        ]
    return verdicts, rejects


def deliveries_by_key(tables):
    valid_responses = [
        row | {"ids": prompt_ids}
        for row in sort_by_arrival(tables)
        if (prompt_ids := validate_response(row)[1])
    ]
    return group_rows(
        valid_responses,
        lambda row: (
            resolve_account_id(row["account_name"], tables["accounts"]),
            row["script_id"],
            *row["ids"],
        ),
    )
