"""Compare full queries on the sample tables with brute-force references where SQL cannot express the result."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from callaudit.operators.audit_log import COMPONENTS
from callaudit.queries import sql
from callaudit.queries.catalog import all_queries
from callaudit.queries.snapshot import RUN_TIME
from tests.brute_force import audit, basics, privacy, prompts, responses
from tests.brute_force.basics import get_latest_rows, normalize_text
from tests.helpers import assert_same_rows, group_rows, collect_rows, values

TABLES = "built-1"
SIDES = ("agent", "customer")


@pytest.fixture
def query(spark, snapshot):
    return lambda name: collect_rows(all_queries()[name](spark, snapshot.folder))


@pytest.fixture(scope="module")
def finder(snapshot):
    return privacy.PiiFinder(snapshot["pii_terms"])


@pytest.fixture(scope="module")
def scripts(snapshot):
    return list(get_latest_rows(snapshot["scripts"], "created_at").values())


@pytest.fixture(scope="module")
def calls(snapshot):
    return list(get_latest_rows(snapshot["redacted_calls"], "redacted_at").values())


@pytest.fixture(scope="module")
def findings(scripts, finder):
    return [
        {
            "script": script,
            "side": side,
            "start": start,
            "end": end,
            "type": entity_type,
            "value": text[start:end],
        }
        for script in scripts
        for side, text in [(side, script[f"{side}_text"]) for side in SIDES]
        for start, end, entity_type in finder.find(text)
    ]


@pytest.fixture(scope="module")
def streamed_calls(snapshot, finder):
    latest_scripts = get_latest_rows(
        privacy.filter_pending_redaction(snapshot["scripts"]), "created_at"
    ).values()
    return [
        privacy.redact_call(script, finder) | {"created_at": script["created_at"]}
        for script in latest_scripts
    ]


@pytest.fixture(scope="module")
def split(snapshot):
    return responses.split(snapshot)


@pytest.fixture(scope="module")
def statuses(snapshot):
    """Map each `(account_id, script_id)` to `{tag: normalized status}`."""
    statuses_by_call = defaultdict(dict)
    for (account_id, script_id, tag), verdict in basics.get_current_verdicts(
        snapshot["verdicts"]
    ).items():
        statuses_by_call[account_id, script_id][tag] = normalize_text(verdict["status"])
    return statuses_by_call


def test_audit_calls_end_to_end(query, snapshot):
    assert_same_rows(query("audit_calls_end_to_end"), audit.audit(snapshot))


def test_transcribe_recordings(query, snapshot):
    expected = []
    for file in basics.distinct(
        file for file in snapshot["landing_files"] if file["container"] == "audio"
    ):
        content = file["content"] or b""
        is_wav = (
            len(content) >= 44
            and content.startswith(b"RIFF")
            and content[8:12] == b"WAVE"
        )
        expected.append(
            {
                "account_name": file["account_name"],
                "path": file["path"],
                "transcript_path": file["path"] + ".json",
                "status": "Succeeded" if is_wav else "Failed",
                "n_channels": content[22] + 256 * content[23] if is_wav else None,
            }
        )
    result = query("transcribe_recordings")
    assert_same_rows(result, expected, ignoring=["body"])
    for row in result:
        document = json.loads(row["body"])
        if row["status"] == "Failed":
            assert list(document) == ["details"]
        else:
            channels = [
                phrase["channel"] for phrase in document["combinedRecognizedPhrases"]
            ]
            assert channels == list(range(row["n_channels"]))


@pytest.mark.parametrize("name", ["ingest_transcripts", "stream_ingest_transcripts"])
def test_ingestion(query, snapshot, name):
    assert_same_rows(query(name), audit.ingest(snapshot))


def test_transcript_error_rates(query, snapshot):
    files_by_account_day = group_rows(
        audit.filter_transcripts(snapshot["landing_files"]),
        lambda f: (f["account_name"].lower(), f["modified_at"].date()),
    )
    assert_same_rows(
        query("transcript_error_rates"),
        [
            {
                "account_name": account_name,
                "landed_date": day,
                "reason": reason,
                "n_files": n,
                "share": n / len(files),
            }
            for (account_name, day), files in files_by_account_day.items()
            for reason, n in Counter(
                audit.read_transcript(file)[1] for file in files
            ).items()
        ],
    )


def test_prefilter_known_scripts(query, snapshot):
    result = query("prefilter_known_scripts")
    known_ids = {script["script_id"] for script in snapshot["scripts"]}
    assert_same_rows(
        result,
        [
            {
                "account_name": file["account_name"],
                "path": file["path"],
                "script_id": audit.read_transcript(file)[0]["script_id"],
            }
            for file in audit.filter_transcripts(snapshot["landing_files"])
        ],
        ignoring=["maybe_known"],
    )
    assert all(row["maybe_known"] for row in result if row["script_id"] in known_ids)
    false_positive_flags = {
        row["script_id"]: row["maybe_known"]
        for row in result
        if row["script_id"] not in known_ids
    }
    assert sum(false_positive_flags.values()) <= 0.02 * len(false_positive_flags) + 5


def test_detect_pii_spans(query, findings):
    assert_same_rows(
        query("detect_pii_spans"),
        [
            {
                "script_id": finding["script"]["script_id"],
                "side": finding["side"],
                "start_pos": finding["start"],
                "end_pos": finding["end"],
                "entity_type": finding["type"],
                "score": 0.38 if finding["type"] == "NUMBER" else None,
                "value": finding["value"],
            }
            for finding in findings
        ],
    )


def test_pii_exposure_by_account(query, scripts, findings):
    total_calls = Counter(
        (script["account_id"], script["period"]) for script in scripts
    )
    groups = group_rows(
        findings,
        lambda f: (
            f["script"]["account_id"],
            f["script"]["period"],
            f["side"],
            f["type"],
        ),
    )
    assert_same_rows(
        query("pii_exposure_by_account"),
        [
            {
                "account_id": account_id,
                "period": period,
                "side": side,
                "entity_type": entity_type,
                "n_findings": len(group),
                "n_values": len({finding["value"] for finding in group}),
                "n_calls": (
                    n_calls := len(
                        {finding["script"]["script_id"] for finding in group}
                    )
                ),
                "call_share": n_calls / total_calls[account_id, period],
            }
            for (account_id, period, side, entity_type), group in groups.items()
        ],
    )


def test_redact_pending_scripts(query, scripts, calls, finder):
    expected = {call["script_id"]: call | {"change": "kept"} for call in calls}
    for script in privacy.filter_pending_redaction(scripts):
        expected[script["script_id"]] = privacy.redact_call(script, finder) | {
            "is_evaluated": False,
            "redacted_at": RUN_TIME,
            "period": script["period"],
            "change": "replaced" if script["script_id"] in expected else "inserted",
        }
    assert_same_rows(
        query("redact_pending_scripts"), expected.values(), ignoring=["created_at"]
    )


def test_store_pii_trail(query, findings):
    assert values(
        query("store_pii_trail"),
        "script_id",
        "side",
        "start_pos",
        "end_pos",
        "entity_type",
    ) == sorted(
        (
            finding["script"]["script_id"],
            finding["side"],
            finding["start"],
            finding["end"],
            finding["type"],
        )
        for finding in findings
        if privacy.filter_pending_redaction([finding["script"]])
    )


def test_stream_redact_scripts(query, streamed_calls):
    assert_same_rows(query("stream_redact_scripts"), streamed_calls)


def test_redact_by_account_policy(query, snapshot, scripts, finder):
    accounts_by_id = {
        account["account_id"]: account for account in snapshot["accounts"]
    }
    expected = []
    for script in privacy.filter_pending_redaction(scripts):
        settings = basics.find_stage_entry(
            accounts_by_id.get(script["account_id"]), "PII transcript"
        )
        entities, allow_list = (
            basics.text_parameter(settings, key) for key in ("entities", "allow_list")
        )
        row = {
            "script_id": script["script_id"],
            "account_id": script["account_id"],
            "n_replaced": 0,
            "n_kept": 0,
        }
        for column in ("agent_text", "customer_text"):
            spans = finder.find(script[column])
            spans_to_redact = [
                (start, end, entity_type)
                for start, end, entity_type in spans
                if entities is None or entity_type in entities.split(",")
                if script[column][start:end] not in (allow_list or "").split(",")
            ]
            row[column] = privacy.replace(script[column], spans_to_redact)
            row["n_replaced"] += len(spans_to_redact)
            row["n_kept"] += len(spans) - len(spans_to_redact)
        expected.append(row)
    assert_same_rows(query("redact_by_account_policy"), expected)


def test_redact_with_entity_model_removes_pii_and_weekdays(query, scripts, finder):
    result = query("redact_with_entity_model")
    assert sorted(row["script_id"] for row in result) == sorted(
        s["script_id"] for s in privacy.filter_pending_redaction(scripts)
    )
    for text in [row[f"{side}_text"] for row in result for side in SIDES]:
        assert not finder.find(text) and not regex.search(r"\b(Monday|Friday)\b", text)


def test_repair_redacted_calls(query, calls, finder):
    assert_same_rows(
        query("repair_redacted_calls"),
        [
            {
                "script_id": call["script_id"],
                "side": side,
                "account_id": call["account_id"],
                "n_leaks": len(spans),
                "entity_types": sorted({entity_type for _, _, entity_type in spans}),
                "repaired_text": finder.redact(call[f"{side}_text"]),
            }
            for call in calls
            for side in SIDES
            if (spans := finder.find(call[f"{side}_text"]))
        ],
    )


def test_redact_verdict_summaries(query, snapshot, finder):
    assert_same_rows(
        query("redact_verdict_summaries"),
        [
            {
                "verdict_id": v["verdict_id"],
                "script_id": v["script_id"],
                "n_findings": n,
                "summary": finder.redact(v["summary"]),
            }
            for v in snapshot["verdicts"]
            if (n := len(finder.find(v["summary"])))
        ],
    )


def test_latest_tags(query, snapshot):
    added_tag_ids = {
        row["tag_id"] for row in snapshot.sql(sql.load_sql("upload_rubric"))
    } - {None}
    assert (
        values(query("latest_tags"), "tag_id")
        == sorted([*added_tag_ids, *values(snapshot["evaluation_tags"], "tag_id")])[-5:]
    )


def test_register_prompts(query, snapshot):
    assert_same_rows(query("register_prompts"), prompts.register_prompts(snapshot))


def test_admit_prompts_in_sequence(query, snapshot):
    assert_same_rows(
        query("admit_prompts_in_sequence"),
        prompts.resolve_conflicts_sequentially(snapshot),
    )


def test_rubric_coverage(query, snapshot):
    def group_by_question(rows):
        enabled_rows = [
            row
            for row in rows
            if row["is_enabled"]
            and None not in (row["account_id"], row["verification_type"])
        ]
        return group_rows(
            enabled_rows,
            lambda row: (
                row["account_id"],
                normalize_text(row["verification_type"]),
                normalize_text(row["tag"]),
            ),
        )

    scenarios_by_key = group_by_question(snapshot["scenarios"])
    verdicts_by_key = group_by_question(snapshot["verdicts"])
    prompts_by_key = group_by_question(
        p | {"tag": tag}
        for p in snapshot["prompts"]
        for tag in basics.prompt_tags(p["prompt_text"]) or ()
    )
    expected = []
    for key in {*scenarios_by_key, *prompts_by_key}:
        n_prompts = len({prompt["prompt_id"] for prompt in prompts_by_key[key]})
        expected.append(
            dict(zip(["account_id", "verification_type", "tag"], key, strict=True))
            | {
                "n_scenarios": len(scenarios_by_key[key]),
                "n_prompts": n_prompts,
                "n_calls": len({v["script_id"] for v in verdicts_by_key[key]}),
                "state": (
                    {0: "unprompted", 1: "covered"}.get(n_prompts, "conflict")
                    if scenarios_by_key[key]
                    else "no_scenario"
                ),
            }
        )
    assert_same_rows(query("rubric_coverage"), expected)


def test_attach_stage_settings(query, snapshot, calls):
    accounts_by_id = {
        account["account_id"]: account for account in snapshot["accounts"]
    }
    expected = []
    for call in calls:
        settings = basics.find_stage_entry(
            accounts_by_id.get(call["account_id"]), "Promptsresults table insert"
        )
        threshold = basics.text_parameter(settings, "threshold") or ""
        expected.append(
            {
                "script_id": call["script_id"],
                "account_id": call["account_id"],
                "has_settings": settings is not None,
                "timeout_seconds": settings and settings["timeout_seconds"],
                "num_workers": settings and settings["num_workers"],
                "model": basics.text_parameter(settings, "model"),
                "threshold": (
                    int(threshold) if regex.fullmatch("[0-9]{1,9}", threshold) else 3000
                ),
            }
        )
    assert_same_rows(query("attach_stage_settings"), expected)


@pytest.mark.parametrize(
    "name",
    ["evaluate_pending_calls", "evaluate_with_language_model", "evaluate_long_calls"],
)
def test_evaluation(query, snapshot, calls, name):
    assert_same_rows(
        query(name),
        audit.answers(audit.awaiting_evaluation(calls), snapshot["prompts"]),
        ignoring=["summary"],
    )


def test_assembled_responses_decode_to_expected_answers(query, snapshot, calls):
    answers = audit.answers(audit.awaiting_evaluation(calls), snapshot["prompts"])
    expected = []
    for (script_id, _), group in group_rows(
        answers, lambda answer: (answer["script_id"], answer["response_no"])
    ).items():
        prompt_id_by_side = {answer["side"]: answer["prompt_id"] for answer in group}
        tag_counts = Counter(answer["tag"] for answer in group)
        for sides, subgroup in group_rows(
            group,
            lambda answer: (
                SIDES if tag_counts[answer["tag"]] == 1 else (answer["side"],)
            ),
        ).items():
            prompt_ids = tuple(
                prompt_id_by_side.get(side, 0) if side in sides else 0 for side in SIDES
            )
            expected.append(
                {
                    "script_id": script_id,
                    "ids": prompt_ids,
                    "statuses": dict(values(subgroup, "tag", "status")),
                }
            )
    assert_same_rows(
        [
            {
                "script_id": row["script_id"],
                "ids": responses.validate_response(row)[1],
                "statuses": {
                    tag: status
                    for tag, (status, _) in responses.decode(row["payload"]).items()
                },
            }
            for row in query("assemble_model_responses")
        ],
        expected,
    )


def test_export_evaluation_requests(query, snapshot, calls):
    prompt_tags = audit.prompt_tags_by_account(snapshot["prompts"])
    assert_same_rows(
        query("export_evaluation_requests"),
        [
            {
                "script_id": call["script_id"],
                "prompt_id": prompt_id,
                "side": side,
                "account_id": call["account_id"],
                "call_text": call[f"{side}_text"],
                "tags": sorted(tags),
            }
            for call in audit.awaiting_evaluation(calls)
            for (side, prompt_id), tags in prompt_tags[call["account_id"]].items()
        ],
    )


def test_stream_audit_calls(query, snapshot, streamed_calls):
    fully_redacted_calls = [
        call
        for call in streamed_calls
        if call["is_agent_redacted"] and call["is_customer_redacted"]
    ]
    assert_same_rows(
        query("stream_audit_calls"), audit.verdicts(fully_redacted_calls, snapshot)
    )


def test_missing_verdicts(query, snapshot, calls):
    prompt_tags = audit.prompt_tags_by_account(snapshot["prompts"])
    expected = []
    verdicts_by_key = group_rows(
        snapshot["verdicts"],
        lambda verdict: (verdict["script_id"], normalize_text(verdict["tag"])),
    )
    for call in (call for call in calls if call["is_evaluated"]):
        tags_by_prompt = prompt_tags[call["account_id"]]
        for tag in set().union(*tags_by_prompt.values()):
            if not any(
                verdict["is_enabled"]
                for verdict in verdicts_by_key[call["script_id"], tag]
            ):
                expected.append(
                    {
                        "script_id": call["script_id"],
                        "tag": tag,
                        "account_id": call["account_id"],
                        "prompt_id": min(
                            prompt_id
                            for (_, prompt_id), tags in tags_by_prompt.items()
                            if tag in tags
                        ),
                        "has_disabled": bool(verdicts_by_key[call["script_id"], tag]),
                    }
                )
    assert_same_rows(query("missing_verdicts"), expected)


def test_explode_responses(query, snapshot):
    assert_same_rows(
        query("explode_responses"),
        [
            {
                "response_id": response["response_id"],
                "tag": tag,
                "script_id": response["script_id"],
                "status": answer and answer[0],
                "summary": answer and answer[1],
                "is_malformed": answer is None,
            }
            for response in responses.sort_by_arrival(snapshot)
            for tag, answer in responses.decode(response["payload"]).items()
        ],
    )


def test_quarantine_responses(query, split):
    assert_same_rows(query("quarantine_responses"), split[1])


def test_stream_store_verdicts(query, split):
    assert_same_rows(query("stream_store_verdicts"), split[0].values())


def test_store_verdicts(query, snapshot, split):
    existing_by_key = group_rows(
        snapshot["verdicts"],
        lambda v: (v["script_id"], v["scenario_id"], v["prompt_id"]),
    )
    assert_same_rows(
        query("store_verdicts"),
        [
            verdict
            | {
                "change": "updated" if existing_by_key[key] else "inserted",
                "created_at": min(
                    (existing["created_at"] for existing in existing_by_key[key]),
                    default=RUN_TIME,
                ),
            }
            for key, verdict in split[0].items()
        ],
        ignoring=["response_id", "updated_at"],
    )


def test_upsert_responses(query, snapshot):
    assert_same_rows(
        query("upsert_responses"),
        [
            dict(
                zip(
                    [
                        "account_id",
                        "script_id",
                        "agent_prompt_id",
                        "customer_prompt_id",
                    ],
                    key,
                    strict=True,
                )
            )
            | {
                "response_id": group[0]["response_id"],
                "payload": group[-1]["payload"],
                "n_deliveries": len(group),
                "is_enabled": True,
                "is_split": False,
                "created_at": group[0]["received_at"],
                "updated_at": group[-1]["received_at"],
            }
            for key, group in responses.deliveries_by_key(snapshot).items()
        ],
    )


def test_mark_evaluated_calls(query, snapshot, calls, split):
    quarantined_ids = {row["response_id"] for row in split[1]}
    expected = []
    latest_by_script = group_rows(
        [group[-1] for group in responses.deliveries_by_key(snapshot).values()],
        lambda row: row["script_id"],
    )
    for call in calls:
        valid_flags = [
            response["response_id"] not in quarantined_ids
            for response in latest_by_script[call["script_id"]]
        ]
        expected.append(
            {
                "script_id": call["script_id"],
                "was_evaluated": call["is_evaluated"],
                "n_responses": len(valid_flags),
                "n_split": sum(valid_flags),
                "is_evaluated": (
                    True if valid_flags and all(valid_flags) else call["is_evaluated"]
                ),
            }
        )
    assert_same_rows(query("mark_evaluated_calls"), expected)


def test_write_audit_log(query, snapshot):
    result = query("write_audit_log")
    component_ids = {name.lower(): i for i, name in enumerate(COMPONENTS, 1)}
    assert len({row["log_id"] for row in result} - {None}) == len(result)
    assert_same_rows(
        result,
        [
            {
                "account_id": basics.resolve_account_id(
                    row["account_name"], snapshot["accounts"]
                ),
                "component_id": component_ids.get(row["component_name"].lower(), -1),
                "item_id": row["item_id"],
                "file_name": row["file_name"],
                "status": row["status"],
                "details": row["details"] and row["details"].lower().replace("'", ""),
                "created_at": row["logged_at"],
            }
            for row in basics.distinct(snapshot["step_outcomes"])
        ],
        ignoring=["log_id"],
    )


def extract_phone_numbers(text):
    return [
        regex.sub("[^0-9]", "", number)[-10:]
        for number in regex.findall(privacy.PII_PATTERNS["PHONE_NUMBER"], text or "")
    ]


def assert_quantiles(row, samples, max_column):
    assert (row["n_calls"], row[max_column]) == (len(samples), max(samples))
    for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        assert row[column] in samples
        assert sum(sample < row[column] for sample in samples) <= (
            quantile + 0.005
        ) * len(samples)
        assert sum(sample <= row[column] for sample in samples) >= (
            quantile - 0.005
        ) * len(samples)


def test_approx_call_length_quantiles(query, scripts):
    word_counts = defaultdict(list)
    for script, side in [(script, side) for script in scripts for side in SIDES]:
        if not script["is_error"] and script[f"{side}_text"] is not None:
            word_counts[script["account_id"], side].append(
                len(basics.words(script[f"{side}_text"]))
            )
    result = query("approx_call_length_quantiles")
    assert len(result) == len(word_counts)
    for row in result:
        assert_quantiles(row, word_counts[row["account_id"], row["side"]], "max_words")


def test_approx_turnaround_quantiles(query, snapshot):
    scripts_by_id = group_rows(snapshot["scripts"], lambda script: script["script_id"])
    turnaround_seconds = defaultdict(list)
    for (account_id, script_id), verdicts in group_rows(
        snapshot["verdicts"], lambda v: (v["account_id"], v["script_id"])
    ).items():
        if scripts_by_id[script_id]:
            turnaround = min(v["created_at"] for v in verdicts) - min(
                s["created_at"] for s in scripts_by_id[script_id]
            )
            for group_key in (account_id, None) if turnaround.days >= 0 else ():
                turnaround_seconds[group_key].append(
                    turnaround.days * 86_400 + turnaround.seconds
                )
    result = query("approx_turnaround_quantiles")
    assert len(result) == len(turnaround_seconds)
    for row in result:
        assert_quantiles(row, turnaround_seconds[row["account_id"]], "max_seconds")


def test_approx_frequent_errors(query, snapshot):
    failures = [
        row
        for row in basics.distinct(snapshot["step_outcomes"])
        if row["status"] != "Succeeded"
    ]
    results_by_stage = group_rows(
        query("approx_frequent_errors"), lambda row: row["component_name"]
    )
    for stage, group in group_rows(
        failures, lambda row: row["component_name"].lower()
    ).items():
        exact_counts = Counter(
            regex.sub("[0-9]+", "#", (row["details"] or "").lower().replace("'", ""))
            for row in group
        )
        assert {row["message"] for row in results_by_stage[stage]} >= {
            message for message, n in exact_counts.items() if 50 * n >= len(group)
        }
        for row in results_by_stage[stage]:
            assert row["n_failures"] == len(group) <= 100 * exact_counts[row["message"]]
            assert (
                abs(row["n_estimate"] - exact_counts[row["message"]])
                <= len(group) / 100
            )
