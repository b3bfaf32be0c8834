from tests.brute_force.basics import (
    distinct,
    normalize_text,
    prompt_tags,
    resolve_account_id,
    words,
)


def check_prompt_files(tables):
    """Validate prompt files in path order.

    Yield each file with its validation error (`fault`), its `questions`, and whether an enabled
    stored prompt already covers any of them (`is_asked`).
    """
    registered_tags = {normalize_text(row["tag"]) for row in tables["evaluation_tags"]}
    rubric = {
        (
            row["account_id"],
            normalize_text(row["verification_type"]),
            normalize_text(row["tag"]),
        )
        for row in tables["scenarios"]
    }
    stored_questions = {
        (row["account_id"], normalize_text(row["verification_type"]), tag)
        for row in tables["prompts"]
        if row["is_enabled"]
        for tag in prompt_tags(row["prompt_text"]) or ()
    }
    for file in sorted(
        distinct(tables["landing_files"]),
        key=lambda file: (file["path"], file["account_name"]),
    ):
        folder, separator, _ = file["path"].partition("/")
        if (
            file["container"] != "prompts"
            or not separator
            or not folder.endswith("_prompts_source")
        ):
            continue
        verification_type, text = (
            folder.removesuffix("_prompts_source"),
            file["body"] or "",
        )
        tags, account_id = prompt_tags(text), resolve_account_id(
            file["account_name"], tables["accounts"]
        )
        questions = {
            (account_id, normalize_text(verification_type), tag) for tag in tags or ()
        }
        error_checks = {
            "too_long": len(words(text)) > 10_000,
            "bad_format": tags is None,
            "no_key": not tags,
            "unregistered_tag": not registered_tags.issuperset(tags or ()),
            "not_in_rubric": not questions <= rubric,
        }
        error_code = next(
            (name for name, failed in error_checks.items() if failed), None
        )
        yield file | {
            "kind": verification_type,
            "fault": error_code,
            "questions": questions,
            "is_asked": bool(questions & stored_questions),
        }


def register_prompts(tables):
    seen_questions = set()
    last_id = max((row["prompt_id"] for row in tables["prompts"]), default=0)
    for file in check_prompt_files(tables):
        outcome = file["fault"] or (
            "conflict"
            if file["is_asked"] or file["questions"] & seen_questions
            else "accepted"
        )
        seen_questions |= set() if file["fault"] else file["questions"]
        is_accepted = outcome == "accepted"
        last_id += is_accepted
        archive_path = (
            f"{file['kind']}_prompts_archive/20240201/{file['path'].partition('/')[2]}"
        )
        yield {
            "account_name": file["account_name"],
            "path": file["path"],
            "verification_type": normalize_text(file["kind"]),
            "outcome": outcome,
            "prompt_id": last_id if is_accepted else None,
            "archive_path": archive_path if is_accepted else None,
        }


def resolve_conflicts_sequentially(tables):
    path_by_question = {}
    for file in check_prompt_files(tables):
        if file["fault"]:
            continue
        blocked_by = (
            None
            if file["is_asked"]
            else min(
                (
                    path_by_question[q]
                    for q in file["questions"]
                    if q in path_by_question
                ),
                default=None,
            )
        )
        outcome = (
            "stored_conflict"
            if file["is_asked"]
            else "file_conflict" if blocked_by else "accepted"
        )
        if outcome == "accepted":
            path_by_question |= dict.fromkeys(file["questions"], file["path"])
        yield {
            "account_name": file["account_name"],
            "path": file["path"],
            "outcome": outcome,
            "blocked_by": blocked_by,
        }
