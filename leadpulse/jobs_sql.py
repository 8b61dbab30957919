"""Reference SQL for the jobs in :mod:`leadpulse.jobs`, in DuckDB's dialect.

Each constant is an independent statement of what the job of the same name
returns, written over the tables as plain views (``campaign_activities``,
``sequence_actions``, ``outreach_sequences``, ``campaigns``). The statements
are phrased unlike the Spark plans (per-row week keys, window first sends,
``EXISTS`` tests against sequences) so a mistake in one is unlikely to repeat
in the other. Tests run both and compare the rows.

The report date is the latest sequence sync, as in the jobs' default.
"""

from __future__ import annotations

# The report date: the latest replica sync.
AS_OF = "(SELECT max(updated_date) FROM outreach_sequences)"

# Export text to wall time: the two accepted shapes, impossible values null.
_TS = (r"CASE WHEN regexp_full_match(created_at, "
       r"'\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}\.\d{3})') "
       r"AND substr(created_at, 1, 4) <> '0000' "
       r"THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END")

ACTS = f"acts AS (SELECT *, {_TS} AS ts FROM campaign_activities)"


def _week_end(x: str) -> str:
    """Saturday on or after the date of ``x``; DuckDB numbers Sunday 0."""
    return f"(CAST({x} AS DATE) + CAST(6 - dayofweek({x}) AS INTEGER))"


def _utc(x: str) -> str:
    """Los Angeles wall time to UTC, the repeated autumn hour read as daylight time."""
    return (f"least(timezone('UTC', timezone('America/Los_Angeles', {x})), "
            f"timezone('UTC', timezone('America/Los_Angeles', {x} - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR)")


def _lookback(x: str, as_of: str = AS_OF) -> str:
    """At or after 00:00 UTC seven days before the report date, read in UTC."""
    return f"{_utc(x)} >= CAST({as_of} - INTERVAL 7 DAY AS TIMESTAMP)"


def _match(x: str) -> str:
    """Campaign name contains Web3 or Web2, case-sensitive."""
    return f"({x} LIKE '%Web3%' OR {x} LIKE '%Web2%')"


_LOOKBACK = _lookback("ts")
_MATCH = _match("campaign_name")
_THIS_WEEK = _week_end(AS_OF)
_RAW_COLS = ("activity_id, created_at, activity_type, email, campaign_id, campaign_name, "
             "sequence_step, email_subject, reply_text, ingested_at")

PARSE_TIMESTAMP = f"WITH {ACTS} SELECT activity_id, created_at, ts AS created_ts FROM acts"
TO_DATE = f"WITH {ACTS} SELECT activity_id, CAST(ts AS DATE) AS created_date FROM acts"
DAY_OF_WEEK = f"WITH {ACTS} SELECT activity_id, CAST(dayofweek(ts) AS INTEGER) AS day_of_week FROM acts"
ADD_DAYS = (f"WITH {ACTS} SELECT activity_id, "
            f"ts + to_days(CAST(6 - dayofweek(ts) AS INTEGER)) AS week_end_ts FROM acts")
CONVERT_TIMEZONE = f"WITH {ACTS} SELECT activity_id, {_utc('ts')} AS created_utc FROM acts"
WEEK_ENDING = f"WITH {ACTS} SELECT activity_id, {_week_end('ts')} AS week_ending FROM acts"
ADD_WEEKS = f"WITH {ACTS} SELECT activity_id, CAST(CAST(ts AS DATE) - INTERVAL 1 WEEK AS DATE) AS shifted_date FROM acts"

FILTER_CAMPAIGNS = f"SELECT {_RAW_COLS} FROM campaign_activities WHERE {_MATCH}"
FILTER_LOOKBACK = (f"WITH {ACTS} SELECT {_RAW_COLS} FROM acts "
                   f"WHERE ts IS NOT NULL AND {_LOOKBACK}")
FILTER_CURRENT_WEEK = (f"SELECT * FROM sequence_actions "
                       f"WHERE {_week_end('created_at')} = {_THIS_WEEK}")
FILTER_CURRENT_WEEK_LITERAL = (
    f"WITH {ACTS} SELECT {_RAW_COLS} FROM acts "
    f"WHERE ts + to_days(CAST(6 - dayofweek(ts) AS INTEGER)) = CAST({_THIS_WEEK} AS TIMESTAMP)")
FILTER_ACCOUNTS = "SELECT * FROM outreach_sequences WHERE account_id IN (411, 522)"
FILTER_UPDATED_ON = f"SELECT * FROM sequence_actions WHERE updated_date = {AS_OF}"
FILTER_SUCCESSFUL_DMS = ("SELECT * FROM sequence_actions "
                         "WHERE action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS'")
FILTER_REPLIES = "SELECT * FROM sequence_actions WHERE trigger_type = 'REPLIED'"

# Every activity with its address's first send over all history (a window per
# address; null for null addresses or addresses never sent to).
FLAGGED = ("flagged AS (SELECT *, CASE WHEN email IS NOT NULL THEN "
           "min(CASE WHEN activity_type = 'emailsSent' THEN ts END) OVER (PARTITION BY email) "
           "END AS first_sent_at FROM acts)")
_IS_FIRST = "(activity_type = 'emailsSent' AND ts = first_sent_at)"

FIRST_SEND_BY_LEAD = (f"WITH {ACTS}, {FLAGGED} SELECT DISTINCT email, first_sent_at FROM flagged "
                      "WHERE first_sent_at IS NOT NULL")
JOIN_FIRST_SEND = f"WITH {ACTS}, {FLAGGED} SELECT activity_id, email, first_sent_at FROM flagged"
CASE_FLAGS = (
    f"WITH {ACTS}, {FLAGGED} SELECT activity_id, "
    "CAST(coalesce(activity_type = 'emailsSent', false) AS INTEGER) AS is_email_sent, "
    "CAST(coalesce(activity_type = 'emailsReplied', false) AS INTEGER) AS is_reply, "
    "CAST(coalesce(activity_type = 'linkedinSent', false) AS INTEGER) AS is_li_request, "
    "CAST(coalesce(activity_type = 'linkedinInviteDone', false) AS INTEGER) AS is_li_message, "
    f"CASE WHEN {_IS_FIRST} THEN email END AS new_lead_email FROM flagged")

def _counts(prefix: str = "") -> str:
    return (
        f"count(*) FILTER (WHERE {prefix}activity_type = 'emailsSent') AS emails_sent, "
        f"count(*) FILTER (WHERE {prefix}activity_type = 'emailsReplied') AS replies, "
        f"count(*) FILTER (WHERE {prefix}activity_type = 'linkedinSent') AS li_requests_sent, "
        f"count(*) FILTER (WHERE {prefix}activity_type = 'linkedinInviteDone') AS li_messages_sent")


ACTIVITY_BY_WEEK = (
    f"WITH {ACTS} SELECT {_week_end('ts')} AS week_ending, {_counts()} "
    f"FROM acts WHERE ts IS NOT NULL AND {_LOOKBACK} AND {_MATCH} GROUP BY 1")

NEW_LEADS_BY_WEEK = (
    f"WITH {ACTS}, {FLAGGED} SELECT {_week_end('ts')} AS week_ending, "
    f"count(DISTINCT email) FILTER (WHERE {_IS_FIRST}) AS new_leads FROM flagged "
    f"WHERE ts IS NOT NULL AND {_LOOKBACK} AND {_MATCH} GROUP BY 1")


def _in_week(as_of: str, literal: bool) -> str:
    """The row's date is in the week of ``as_of``; literal: and it is stamped at midnight."""
    cond = f"{_week_end('ts')} = {_week_end(as_of)}"
    if literal:
        cond += " AND ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)"
    return cond


CURRENT_WEEK_TOTAL = (
    f"WITH {ACTS} SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE activity_type IN "
    "('emailsSent', 'emailsReplied', 'linkedinSent', 'linkedinInviteDone')) END AS current_week_total "
    f"FROM acts WHERE ts IS NOT NULL AND {_LOOKBACK} AND {_MATCH} AND {_in_week(AS_OF, False)}")


def _campaign_count(activity_type: str, name: str, as_of: str = AS_OF, literal: bool = False) -> str:
    """Rows of one type in the week of ``as_of``; NULL when the week holds no in-scope row."""
    return (
        f"WITH {ACTS} SELECT CASE WHEN count(*) > 0 THEN "
        f"count(*) FILTER (WHERE activity_type = '{activity_type}') END AS {name} FROM acts "
        f"WHERE ts IS NOT NULL AND {_lookback('ts', as_of)} AND {_MATCH} AND {_in_week(as_of, literal)}")


def _new_leads(name: str, as_of: str = AS_OF, literal: bool = False) -> str:
    """Addresses whose first send is an in-scope send of the week of ``as_of``."""
    return (
        f"WITH {ACTS}, {FLAGGED} SELECT CASE WHEN count(*) > 0 THEN "
        f"count(DISTINCT email) FILTER (WHERE {_IS_FIRST}) END AS {name} FROM flagged "
        f"WHERE ts IS NOT NULL AND {_lookback('ts', as_of)} AND {_MATCH} AND {_in_week(as_of, literal)}")


def _tracked_exists(as_of: str = AS_OF, alias: str = "a") -> str:
    """The action's sequence is one of the tracked accounts' sequences seen by sync ``as_of``."""
    return (f"EXISTS (SELECT 1 FROM outreach_sequences s WHERE s.uuid = {alias}.sequence_id "
            f"AND s.account_id IN (411, 522) AND s.updated_date = {as_of})")


_TRACKED = _tracked_exists()


def _x_reach(condition: str, name: str, as_of: str = AS_OF) -> str:
    return (
        f"SELECT count(DISTINCT a.lead_id) AS {name} FROM sequence_actions a "
        f"WHERE a.updated_date = {as_of} AND {condition} AND {_tracked_exists(as_of)} "
        f"AND {_week_end('a.created_at')} = {_week_end(as_of)}")


_DM = "(action_type = 'SEND_TWITTER_DM' AND status = 'SUCCESS')"
_REPLY = "(trigger_type = 'REPLIED')"

TOTAL_EMAILS_SENT = _campaign_count("emailsSent", "total_emails_sent")
TOTAL_REPLIES = _campaign_count("emailsReplied", "total_replies")
TOTAL_UNIQUE_LEADS = _new_leads("total_unique_leads")
TOTAL_LI_REQUESTS_SENT = _campaign_count("linkedinSent", "total_li_requests_sent")
TOTAL_LI_MESSAGES_SENT = _campaign_count("linkedinInviteDone", "total_li_messages_sent")
TOTAL_UNIQUE_X_DMS = _x_reach(_DM, "total_unique_x_dms")
TOTAL_X_RESPONSES = _x_reach(_REPLY, "total_x_responses")
WEEKLY_EMAILS_SENT = _campaign_count("emailsSent", "weekly_emails_sent")
WEEKLY_NEW_LEADS = _new_leads("weekly_new_leads")
WEEKLY_REPLIES = _campaign_count("emailsReplied", "weekly_replies")
WEEKLY_LI_REQUESTS_SENT = _campaign_count("linkedinSent", "weekly_li_requests_sent")
WEEKLY_LI_MESSAGES_SENT = _campaign_count("linkedinInviteDone", "weekly_li_messages_sent")
WEEKLY_UNIQUE_X_DMS = _x_reach(_DM, "weekly_unique_x_dms")
WEEKLY_X_RESPONSES = _x_reach(_REPLY, "weekly_x_responses")

PROJECT_LEAD_WEEKS = f"SELECT lead_id, {_week_end('created_at')} AS week_ending FROM sequence_actions"
SEMI_JOIN_SEQUENCES = f"SELECT * FROM sequence_actions a WHERE {_TRACKED}"
DISTINCT_LEADS = "SELECT COUNT(DISTINCT lead_id) AS distinct_leads FROM sequence_actions"

X_WEEKLY_SERIES = (
    f"WITH picked AS (SELECT lead_id, {_week_end('created_at')} AS week_ending, "
    f"{_DM} AS is_dm, {_REPLY} AS is_reply FROM sequence_actions a "
    f"WHERE {_TRACKED} AND updated_date = {AS_OF} AND ({_DM} OR {_REPLY})) "
    "SELECT week_ending, COUNT(DISTINCT CASE WHEN is_dm THEN lead_id END) AS unique_x_dms, "
    "COUNT(DISTINCT CASE WHEN is_reply THEN lead_id END) AS x_responses "
    "FROM picked GROUP BY week_ending")

X_REACH_BY_ACCOUNT = (
    f"WITH seqs AS (SELECT DISTINCT uuid, account_id FROM outreach_sequences WHERE updated_date = {AS_OF}), "
    f"picked AS (SELECT s.account_id, a.lead_id, {_week_end('a.created_at')} AS week_ending, "
    f"(a.action_type = 'SEND_TWITTER_DM' AND a.status = 'SUCCESS') AS is_dm, "
    f"(a.trigger_type = 'REPLIED') AS is_reply "
    f"FROM sequence_actions a JOIN seqs s ON a.sequence_id = s.uuid "
    f"WHERE a.updated_date = {AS_OF}) "
    "SELECT account_id, week_ending, COUNT(DISTINCT CASE WHEN is_dm THEN lead_id END) AS unique_x_dms, "
    "COUNT(DISTINCT CASE WHEN is_reply THEN lead_id END) AS x_responses "
    "FROM picked WHERE is_dm OR is_reply GROUP BY account_id, week_ending")

X_REACH_BY_SEQUENCE = (
    f"WITH tracked AS (SELECT uuid, min(account_id) AS account_id FROM outreach_sequences "
    f"WHERE account_id IN (411, 522) AND updated_date = {AS_OF} GROUP BY uuid) "
    "SELECT t.uuid, t.account_id, "
    f"COUNT(DISTINCT CASE WHEN a.action_type = 'SEND_TWITTER_DM' AND a.status = 'SUCCESS' THEN a.lead_id END) AS unique_x_dms, "
    "COUNT(DISTINCT CASE WHEN a.trigger_type = 'REPLIED' THEN a.lead_id END) AS x_responses "
    "FROM tracked t LEFT JOIN sequence_actions a ON a.sequence_id = t.uuid "
    f"AND a.updated_date = {AS_OF} AND {_week_end('a.created_at')} = {_THIS_WEEK} "
    "GROUP BY t.uuid, t.account_id")

SEQUENCE_REPLY_FUNNEL = (
    f"WITH seqs AS (SELECT uuid, min(account_id) AS account_id FROM outreach_sequences "
    f"WHERE updated_date = {AS_OF} GROUP BY uuid), "
    f"acts AS (SELECT * FROM sequence_actions WHERE updated_date = {AS_OF} AND lead_id IS NOT NULL), "
    f"dms AS (SELECT sequence_id, lead_id, min(created_at) AS first_dm FROM acts WHERE {_DM} GROUP BY 1, 2), "
    f"reps AS (SELECT sequence_id, lead_id, max(created_at) AS last_reply FROM acts WHERE {_REPLY} GROUP BY 1, 2) "
    "SELECT s.uuid, s.account_id, "
    "(SELECT count(*) FROM dms WHERE dms.sequence_id = s.uuid) AS dm_leads, "
    "(SELECT count(*) FROM reps WHERE reps.sequence_id = s.uuid) AS replied_leads, "
    "(SELECT count(*) FROM dms JOIN reps USING (sequence_id, lead_id) "
    " WHERE dms.sequence_id = s.uuid AND reps.last_reply >= dms.first_dm) AS replied_after_dm "
    "FROM seqs s")

DM_FAILURE_REASONS = (
    f"SELECT {_week_end('created_at')} AS week_ending, error_message, count(*) AS failed_dms, "
    "COUNT(DISTINCT lead_id) AS failed_leads FROM sequence_actions "
    "WHERE action_type = 'SEND_TWITTER_DM' AND status = 'FAILED' GROUP BY 1, 2")

_KNOWN_TYPES = ("'emailsSent', 'emailsOpened', 'emailsClicked', 'emailsReplied', 'emailsBounced', "
                "'emailsUnsubscribed', 'linkedinSent', 'linkedinInviteDone', 'linkedinVisitDone', "
                "'linkedinReplied', 'linkedinInviteAccepted'")
_CHECKS = [
    ("created_at_null", "created_at IS NULL"),
    ("created_at_invalid", "created_at IS NOT NULL AND ts IS NULL"),
    ("activity_type_null", "activity_type IS NULL"),
    ("activity_type_unknown", f"activity_type IS NOT NULL AND activity_type NOT IN ({_KNOWN_TYPES})"),
    ("email_null", "email IS NULL"),
    ("email_untrimmed", r"regexp_matches(email, '^\s|\s$')"),
    ("campaign_name_null", "campaign_name IS NULL"),
]

ACTIVITIES_QUARANTINE = (
    f"WITH {ACTS}, tagged AS (SELECT activity_id, created_at, list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _CHECKS)
    + "], lambda x: x IS NOT NULL) AS reasons FROM acts) "
    "SELECT activity_id, created_at, reasons FROM tagged WHERE len(reasons) > 0")

ACTIVITY_QUALITY_REPORT = (
    f"WITH {ACTS}, total AS (SELECT count(*) AS n FROM acts) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, (SELECT count(*) FROM acts WHERE {cond}) AS failing_rows, "
        "(SELECT n FROM total) AS total_rows"
        for name, cond in _CHECKS if name != "campaign_name_null")
    + " UNION ALL SELECT 'repeated_row', (SELECT count(*) - count(DISTINCT activity_id) FROM acts), "
    "(SELECT n FROM total)")

ACTIVITIES_DEDUP = (f"SELECT DISTINCT {_RAW_COLS} FROM campaign_activities")
DUPLICATE_DELIVERIES = ("SELECT activity_id, count(*) AS copies FROM campaign_activities "
                        "GROUP BY activity_id HAVING count(*) > 1")
EMAIL_IDENTITY_VARIANTS = (
    r"SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email, "
    "count(DISTINCT email) AS spellings, count(*) AS rows FROM campaign_activities "
    "WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2")
CAMPAIGN_NAME_AUDIT = (
    "SELECT campaign_name, count(*) AS rows, "
    f"coalesce({_MATCH}, false) AS matches, "
    f"NOT coalesce({_MATCH}, false) AND coalesce(lower(campaign_name) LIKE '%web3%' "
    "OR lower(campaign_name) LIKE '%web2%' OR lower(campaign_name) LIKE '%web 3%' "
    "OR lower(campaign_name) LIKE '%web 2%', false) AS near_miss "
    "FROM campaign_activities GROUP BY campaign_name")
STALE_SEQUENCE_REPORT = (
    "SELECT 'outreach_sequences' AS table_name, updated_date, count(*) AS rows, "
    "count(DISTINCT uuid) AS keys FROM outreach_sequences GROUP BY updated_date "
    "UNION ALL SELECT 'sequence_actions', updated_date, count(*), count(DISTINCT action_id) "
    "FROM sequence_actions GROUP BY updated_date")
UNKNOWN_SEQUENCE_ACTIONS = (
    "SELECT action_id, sequence_id, CASE WHEN sequence_id IS NULL THEN 'null' ELSE 'unknown' END AS reason "
    "FROM sequence_actions a WHERE sequence_id IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM outreach_sequences s WHERE s.uuid = a.sequence_id)")

DAILY_ACTIVITY_COUNTS = (
    f"WITH {ACTS} SELECT CAST(ts AS DATE) AS activity_date, activity_type, count(*) AS rows, "
    "count(DISTINCT email) AS leads FROM acts WHERE ts IS NOT NULL GROUP BY 1, 2")


def _weekly_with_leads(where: str, keys: str, n_keys: int) -> str:
    """Counts and new leads per key over flagged rows passing ``where``."""
    return (
        f"SELECT {keys}, {_counts()}, "
        f"count(DISTINCT email) FILTER (WHERE {_IS_FIRST}) AS new_leads "
        f"FROM flagged WHERE ts IS NOT NULL AND {where} "
        f"GROUP BY {', '.join(str(i + 1) for i in range(n_keys))}")


CAMPAIGN_WEEKLY_SERIES = (
    f"WITH {ACTS}, {FLAGGED}, w AS ("
    + _weekly_with_leads(_MATCH, f"{_week_end('ts')} AS week_ending", 1)
    + ") SELECT week_ending, emails_sent, replies, new_leads, li_requests_sent, li_messages_sent FROM w")

METRICS_BY_CAMPAIGN_WEEK = (
    f"WITH {ACTS}, {FLAGGED}, w AS ("
    + _weekly_with_leads("true", f"campaign_id, {_week_end('ts')} AS week_ending", 2)
    + ") SELECT w.campaign_id, w.week_ending, c.campaign_name, c.status, w.emails_sent, w.replies, "
    "w.li_requests_sent, w.li_messages_sent, w.new_leads FROM w LEFT JOIN campaigns c "
    "ON w.campaign_id = c.campaign_id")

WEEK_MODE_GAP = (
    f"WITH {ACTS} SELECT {_week_end('ts')} AS week_ending, count(*) AS calendar_emails_sent, "
    "count(*) FILTER (WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS literal_emails_sent "
    f"FROM acts WHERE ts IS NOT NULL AND activity_type = 'emailsSent' AND {_MATCH} GROUP BY 1")

NEW_LEAD_ATTRIBUTION = (
    f"WITH {ACTS}, {FLAGGED} SELECT email, first_sent_at, count(DISTINCT campaign_id) AS first_campaigns, "
    f"min(campaign_id) AS first_campaign_id, bool_or(coalesce({_MATCH}, false)) AS matched "
    f"FROM flagged WHERE {_IS_FIRST} GROUP BY email, first_sent_at")


DAILY_LIMIT_USAGE = (
    f"WITH {ACTS}, sent AS (SELECT campaign_id, CAST(ts AS DATE) AS send_date, count(*) AS emails_sent "
    "FROM acts WHERE ts IS NOT NULL AND activity_type = 'emailsSent' GROUP BY 1, 2) "
    "SELECT s.campaign_id, s.send_date, c.campaign_name, c.status, s.emails_sent, c.daily_limit, "
    "CASE WHEN c.daily_limit > 0 THEN s.emails_sent / c.daily_limit END AS usage, "
    "coalesce(s.emails_sent > c.daily_limit, false) AS over_limit "
    "FROM sent s LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id")


CAMPAIGN_NAME_HISTORY = (
    f"WITH {ACTS}, n AS (SELECT campaign_id, campaign_name, count(*) AS rows, min(ts) AS first_seen, "
    "max(ts) AS last_seen FROM acts GROUP BY 1, 2) "
    f"SELECT n.campaign_id, n.campaign_name, n.rows, n.first_seen, n.last_seen, "
    f"coalesce({_match('n.campaign_name')}, false) AS matches, "
    "coalesce(n.campaign_name = c.campaign_name, false) AS is_current "
    "FROM n LEFT JOIN campaigns c ON c.campaign_id = n.campaign_id")


def _close(week: str) -> str:
    """The instant of the Sunday 00:00 after ``week``, Los Angeles time."""
    return f"timezone('America/Los_Angeles', CAST({week} + 1 AS TIMESTAMP))"


LATE_ARRIVALS_BY_WEEK = (
    f"WITH {ACTS}, w AS (SELECT {_week_end('ts')} AS week_ending, ingested_at FROM acts "
    "WHERE ts IS NOT NULL) SELECT week_ending, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE ingested_at > {_close('week_ending')}) AS late_rows "
    "FROM w GROUP BY week_ending")

METRIC_RESTATEMENT = (
    f"WITH {ACTS}, w AS (SELECT {_week_end('ts')} AS week_ending, ingested_at FROM acts "
    f"WHERE ts IS NOT NULL AND activity_type = 'emailsSent' AND {_MATCH}) "
    f"SELECT week_ending, count(*) FILTER (WHERE ingested_at <= {_close('week_ending')}) AS emails_sent_at_close, "
    "count(*) AS emails_sent_now, "
    f"count(*) FILTER (WHERE ingested_at > {_close('week_ending')}) AS restated "
    "FROM w GROUP BY week_ending")

def daily_report_sql(as_of: str = AS_OF, literal: bool = False) -> str:
    """One row: the report date and its seven metrics, each from its own statement."""
    return (
        f"SELECT CAST({as_of} AS DATE) AS as_of, "
        f"({_campaign_count('emailsSent', 'n', as_of, literal)}) AS total_emails_sent, "
        f"({_campaign_count('emailsReplied', 'n', as_of, literal)}) AS total_replies, "
        f"({_new_leads('n', as_of, literal)}) AS total_unique_leads, "
        f"({_campaign_count('linkedinSent', 'n', as_of, literal)}) AS total_li_requests_sent, "
        f"({_campaign_count('linkedinInviteDone', 'n', as_of, literal)}) AS total_li_messages_sent, "
        f"({_x_reach(_DM, 'n', as_of)}) AS total_unique_x_dms, "
        f"({_x_reach(_REPLY, 'n', as_of)}) AS total_x_responses")


DAILY_REPORT = daily_report_sql()
DAILY_REPORT_LITERAL = daily_report_sql(literal=True)
WEEKLY_REPORT = (
    f"SELECT as_of, total_emails_sent AS weekly_emails_sent, total_unique_leads AS weekly_new_leads, "
    "total_replies AS weekly_replies, total_li_requests_sent AS weekly_li_requests_sent, "
    "total_li_messages_sent AS weekly_li_messages_sent, total_unique_x_dms AS weekly_unique_x_dms, "
    f"total_x_responses AS weekly_x_responses FROM ({DAILY_REPORT})")


def _v(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"


REPORT_MESSAGE = (
    f"WITH r AS ({DAILY_REPORT}) "
    "SELECT as_of, 'daily' AS report_kind, 'Daily Data Usage Monitoring Alert' || chr(10) || chr(10) || "
    "'Metrics:' || chr(10) || chr(10) || 'Email campaigns:' || chr(10) || "
    f"'- Total Emails Sent: ' || {_v('total_emails_sent')} || chr(10) || "
    f"'- Total Replies: ' || {_v('total_replies')} || chr(10) || "
    f"'- Total Unique Leads: ' || {_v('total_unique_leads')} || chr(10) || "
    f"'- Total LI Requests Sent: ' || {_v('total_li_requests_sent')} || chr(10) || "
    f"'- Total LI Messages Sent: ' || {_v('total_li_messages_sent')} || chr(10) || chr(10) || "
    f"'X:' || chr(10) || '- Total Unique X DMs: ' || {_v('total_unique_x_dms')} || chr(10) || "
    f"'- Total X Responses: ' || {_v('total_x_responses')} AS message FROM r "
    "UNION ALL "
    "SELECT as_of, 'weekly', 'Weekly Data Usage Monitoring Alert' || chr(10) || chr(10) || "
    "'Metrics:' || chr(10) || chr(10) || 'Email campaigns:' || chr(10) || "
    f"'- Weekly Emails Sent: ' || {_v('total_emails_sent')} || chr(10) || "
    f"'- Weekly New Leads: ' || {_v('total_unique_leads')} || chr(10) || "
    f"'- Weekly Replies: ' || {_v('total_replies')} || chr(10) || "
    f"'- Weekly LI Requests Sent: ' || {_v('total_li_requests_sent')} || chr(10) || "
    f"'- Weekly LI Messages Sent: ' || {_v('total_li_messages_sent')} || chr(10) || chr(10) || "
    f"'X:' || chr(10) || '- Weekly Unique X DMs: ' || {_v('total_unique_x_dms')} || chr(10) || "
    f"'- Weekly X Responses: ' || {_v('total_x_responses')} FROM r")

SCHEDULED_REPORTS = (
    f"WITH r AS ({DAILY_REPORT}), kinds AS (SELECT 'daily' AS report_kind "
    f"UNION ALL SELECT 'weekly' WHERE dayofweek({AS_OF}) = 1) "
    "SELECT r.as_of, k.report_kind, r.total_emails_sent AS emails_sent, r.total_replies AS replies, "
    "r.total_unique_leads AS new_leads, r.total_li_requests_sent AS li_requests_sent, "
    "r.total_li_messages_sent AS li_messages_sent, r.total_unique_x_dms AS unique_x_dms, "
    "r.total_x_responses AS x_responses FROM r, kinds k")


def reports_for_dates_sql(dates: str) -> str:
    """Daily reports for every date of ``dates`` (a query with one DATE column ``d``).

    Stated set-wise: campaign metrics per week over matching rows, joined to
    each date's week; X metrics per sync date through an EXISTS test against
    sequences of the same sync.
    """
    return (
        f"WITH {ACTS}, {FLAGGED}, dates AS ({dates}), w AS ("
        + _weekly_with_leads(_MATCH, f"{_week_end('ts')} AS week_ending", 1)
        + "), xr AS (SELECT updated_date AS d, "
        f"count(DISTINCT lead_id) FILTER (WHERE {_DM}) AS dms, "
        f"count(DISTINCT lead_id) FILTER (WHERE {_REPLY}) AS reps "
        "FROM sequence_actions a WHERE EXISTS (SELECT 1 FROM outreach_sequences s "
        "WHERE s.uuid = a.sequence_id AND s.account_id IN (411, 522) AND s.updated_date = a.updated_date) "
        f"AND {_week_end('created_at')} = {_week_end('updated_date')} GROUP BY 1) "
        "SELECT dates.d AS as_of, w.emails_sent AS total_emails_sent, w.replies AS total_replies, "
        "w.new_leads AS total_unique_leads, w.li_requests_sent AS total_li_requests_sent, "
        "w.li_messages_sent AS total_li_messages_sent, "
        "coalesce(xr.dms, 0) AS total_unique_x_dms, coalesce(xr.reps, 0) AS total_x_responses "
        f"FROM dates LEFT JOIN w ON w.week_ending = {_week_end('dates.d')} "
        "LEFT JOIN xr ON xr.d = dates.d")


REPORT_BACKFILL = reports_for_dates_sql(
    f"SELECT CAST(unnest(generate_series(CAST(date_trunc('month', {AS_OF} - INTERVAL 3 MONTH) AS DATE), "
    f"{AS_OF}, INTERVAL 1 DAY)) AS DATE) AS d")

# Every run of a week of nights sees only the rows that had arrived by then.
_NIGHTS = f"SELECT CAST(unnest(generate_series({AS_OF} - INTERVAL 6 DAY, {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS d"
NIGHTLY_REPORT_RUNS = (
    f"WITH {ACTS}, runs AS (SELECT d, timezone('UTC', d + to_minutes(5 * k)) AS run_at "
    f"FROM ({_NIGHTS}), (SELECT unnest(range(12)) AS k)), "
    "seen AS (SELECT run_at, d, acts.* FROM runs JOIN acts ON ingested_at <= run_at WHERE ts IS NOT NULL), "
    "firsts AS (SELECT run_at, email, min(ts) AS first_sent_at FROM seen "
    "WHERE activity_type = 'emailsSent' AND email IS NOT NULL GROUP BY ALL), "
    "w AS (SELECT run_at, count(*) FILTER (WHERE activity_type = 'emailsSent') AS emails_sent, "
    "count(*) FILTER (WHERE activity_type = 'emailsReplied') AS replies, "
    f"count(DISTINCT email) FILTER (WHERE {_IS_FIRST}) AS new_leads, "
    "count(*) FILTER (WHERE activity_type = 'linkedinSent') AS li_requests_sent, "
    "count(*) FILTER (WHERE activity_type = 'linkedinInviteDone') AS li_messages_sent "
    "FROM seen LEFT JOIN firsts USING (run_at, email) "
    f"WHERE {_MATCH} AND {_week_end('ts')} = {_week_end('d')} GROUP BY run_at) "
    "SELECT run_at, runs.d AS as_of, emails_sent AS total_emails_sent, replies AS total_replies, "
    "new_leads AS total_unique_leads, li_requests_sent AS total_li_requests_sent, "
    "li_messages_sent AS total_li_messages_sent, r.total_unique_x_dms, r.total_x_responses "
    f"FROM runs LEFT JOIN w USING (run_at) JOIN ({reports_for_dates_sql(_NIGHTS)}) r ON r.as_of = runs.d")

STREAM_REPORT_HISTORY = reports_for_dates_sql(
    f"SELECT CAST(unnest(generate_series({AS_OF} - INTERVAL 12 DAY, {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS d")

SCAN_CAMPAIGN_ACTIVITIES = (
    f"WITH {ACTS} SELECT activity_id, ts AS created_at, activity_type, email, campaign_id, "
    "campaign_name, sequence_step, email_subject, reply_text, ingested_at FROM acts")
SCAN_SEQUENCE_ACTIONS = ("SELECT action_id, lead_id, sequence_id, created_at, action_type, status, "
                         "trigger_type, updated_date, message_text, error_message FROM sequence_actions")
SCAN_SEQUENCES = ("SELECT uuid, account_id, sequence_name, status, created_at, updated_date "
                  "FROM outreach_sequences")
ACTIONS_REPLICA_MERGE = (
    f"SELECT * EXCLUDE (rn) FROM ({SCAN_SEQUENCE_ACTIONS.replace('FROM sequence_actions', '')}, "
    "row_number() OVER (PARTITION BY action_id ORDER BY updated_date DESC NULLS LAST) AS rn "
    "FROM sequence_actions) WHERE rn = 1")
SEQUENCES_REPLICA_MERGE = (
    "SELECT * EXCLUDE (rn), coalesce(updated_date = (SELECT max(updated_date) FROM outreach_sequences), "
    "false) AS is_current FROM (SELECT uuid, account_id, sequence_name, status, created_at, updated_date, "
    "row_number() OVER (PARTITION BY uuid ORDER BY updated_date DESC NULLS LAST) AS rn "
    "FROM outreach_sequences) WHERE rn = 1")
ACTIVITIES_STREAM_INGEST = (
    f"WITH {ACTS} SELECT activity_id, ts AS created_at, activity_type, email, campaign_id, "
    "campaign_name, sequence_step, email_subject, reply_text, ingested_at, CAST(ts AS DATE) AS event_date "
    "FROM acts WHERE ts IS NOT NULL")
STREAM_ACTIVITY_WEEK_COUNTS = (
    f"SELECT week_ending, emails_sent, replies, li_requests_sent, li_messages_sent "
    f"FROM ({CAMPAIGN_WEEKLY_SERIES})")
STREAM_WEEKLY_COUNTS_WITH_CUTOFF = (
    f"WITH {ACTS}, r AS (SELECT {_week_end('ts')} AS week_ending, activity_type, "
    f"ingested_at <= {_close(_week_end('ts'))} + INTERVAL 48 HOUR AS kept FROM acts "
    f"WHERE ts IS NOT NULL AND {_MATCH}) "
    "SELECT week_ending, "
    "count(*) FILTER (WHERE kept AND activity_type = 'emailsSent') AS emails_sent, "
    "count(*) FILTER (WHERE kept AND activity_type = 'emailsReplied') AS replies, "
    "count(*) FILTER (WHERE kept AND activity_type = 'linkedinSent') AS li_requests_sent, "
    "count(*) FILTER (WHERE kept AND activity_type = 'linkedinInviteDone') AS li_messages_sent, "
    "count(*) FILTER (WHERE NOT kept) AS dropped_rows FROM r GROUP BY week_ending")

# Reference SQL by job name.
EMAIL_STEP_FUNNEL = (
    "SELECT campaign_id, sequence_step, " + ", ".join(
        f"count(DISTINCT CASE WHEN activity_type = 'emails{kind}' THEN email END) AS leads_{kind.lower()}"
        for kind in ("Sent", "Opened", "Clicked", "Replied", "Bounced", "Unsubscribed"))
    + " FROM campaign_activities WHERE activity_type IN ('emailsSent', 'emailsOpened', 'emailsClicked', "
    "'emailsReplied', 'emailsBounced', 'emailsUnsubscribed') GROUP BY ALL")
NEW_LEAD_REPLY_COHORTS = (
    f"WITH {ACTS}, firsts AS (SELECT email, min(ts) AS first FROM acts WHERE activity_type = 'emailsSent' "
    "AND email IS NOT NULL AND ts IS NOT NULL GROUP BY email), "
    "leads AS (SELECT email, first, (SELECT min(r.ts) FROM acts r WHERE r.email = f.email AND r.ts >= f.first "
    "AND r.activity_type = 'emailsReplied') AS answered FROM firsts f WHERE EXISTS (SELECT 1 FROM acts a "
    f"WHERE a.email = f.email AND a.ts = f.first AND a.activity_type = 'emailsSent' AND {_match('a.campaign_name')})) "
    f"SELECT {_week_end('first')} AS week_ending, CAST(({_week_end('answered')} - {_week_end('first')}) // 7 AS INTEGER) "
    "AS weeks_to_reply, count(*) AS leads FROM leads GROUP BY ALL")
SENDS_AFTER_UNSUBSCRIBE = (
    f"WITH {ACTS}, named AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS address FROM acts "
    "WHERE ts IS NOT NULL AND email IS NOT NULL), "
    "gone AS (SELECT address, min(ts) AS unsubscribed_at FROM named WHERE activity_type = 'emailsUnsubscribed' GROUP BY 1) "
    "SELECT DISTINCT activity_id, email, campaign_id, ts AS sent_at, unsubscribed_at FROM named JOIN gone USING (address) "
    "WHERE activity_type = 'emailsSent' AND ts > unsubscribed_at")
LEAD_CONTACT_GAPS = (
    f"WITH {ACTS}, sends AS (SELECT DISTINCT activity_id, email, CAST(ts AS DATE) AS day FROM acts "
    f"WHERE activity_type = 'emailsSent' AND email IS NOT NULL AND CAST(ts AS DATE) <= {AS_OF}), "
    "gaps AS (SELECT email, day, day - lag(day) OVER (PARTITION BY email ORDER BY day) AS gap FROM sends) "
    "SELECT email, count(*) AS emails_sent, CAST(min(gap) AS INTEGER) AS shortest_gap, CAST(median(gap) AS DOUBLE) AS median_gap, "
    f"CAST(max(gap) AS INTEGER) AS longest_gap, CAST({AS_OF} - max(day) AS INTEGER) AS days_since_last FROM gaps GROUP BY email")
REPLY_SURVIVAL = (
    f"WITH {ACTS}, dated AS (SELECT *, CAST(ts AS DATE) AS day FROM acts WHERE email IS NOT NULL AND CAST(ts AS DATE) <= {AS_OF}), "
    "firsts AS (SELECT campaign_id, email, min(day) AS first FROM dated WHERE activity_type = 'emailsSent' GROUP BY ALL), "
    "leads AS (SELECT f.campaign_id, f.email, first, min(r.day) AS reply FROM firsts f LEFT JOIN dated r ON "
    "r.activity_type = 'emailsReplied' AND r.campaign_id = f.campaign_id AND r.email = f.email AND r.day >= first GROUP BY ALL), "
    f"spans AS (SELECT campaign_id, reply, CAST(coalesce(reply, {AS_OF}) - first AS INTEGER) AS days FROM leads), "
    "steps AS (SELECT campaign_id, days, count(*) AS replies, (SELECT count(*) FROM spans o WHERE o.campaign_id = s.campaign_id "
    "AND o.days >= s.days) AS at_risk FROM spans s WHERE reply IS NOT NULL GROUP BY campaign_id, days) "
    "SELECT *, product(1 - replies / at_risk) OVER (PARTITION BY campaign_id ORDER BY days) AS open_share FROM steps")
# The exact numbers that unique_leads_any_span approximates, for all spans of the last full month.
UNIQUE_LEADS_BY_SPAN = (
    f"WITH {ACTS}, days AS (SELECT DISTINCT CAST(ts AS DATE) AS day, email FROM acts WHERE activity_type = 'emailsSent' "
    f"AND email IS NOT NULL AND {_match('campaign_name')}), "
    f"month AS (SELECT CAST(unnest(generate_series(date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH, "
    f"date_trunc('month', {AS_OF}) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day) "
    "SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT email) AS unique_leads FROM month f JOIN month l ON l.day >= f.day "
    "LEFT JOIN days d ON d.day BETWEEN f.day AND l.day GROUP BY ALL")

BY_JOB: dict[str, str] = {
    "parse_timestamp": PARSE_TIMESTAMP,
    "to_date": TO_DATE,
    "day_of_week": DAY_OF_WEEK,
    "add_days": ADD_DAYS,
    "convert_timezone": CONVERT_TIMEZONE,
    "week_ending": WEEK_ENDING,
    "add_weeks": ADD_WEEKS,
    "filter_campaigns": FILTER_CAMPAIGNS,
    "filter_lookback": FILTER_LOOKBACK,
    "filter_current_week": FILTER_CURRENT_WEEK,
    "filter_current_week_literal": FILTER_CURRENT_WEEK_LITERAL,
    "filter_accounts": FILTER_ACCOUNTS,
    "filter_updated_on": FILTER_UPDATED_ON,
    "filter_successful_dms": FILTER_SUCCESSFUL_DMS,
    "filter_replies": FILTER_REPLIES,
    "case_flags": CASE_FLAGS,
    "first_send_by_lead": FIRST_SEND_BY_LEAD,
    "join_first_send": JOIN_FIRST_SEND,
    "activity_by_week": ACTIVITY_BY_WEEK,
    "new_leads_by_week": NEW_LEADS_BY_WEEK,
    "current_week_total": CURRENT_WEEK_TOTAL,
    "total_emails_sent": TOTAL_EMAILS_SENT,
    "total_replies": TOTAL_REPLIES,
    "total_unique_leads": TOTAL_UNIQUE_LEADS,
    "total_li_requests_sent": TOTAL_LI_REQUESTS_SENT,
    "total_li_messages_sent": TOTAL_LI_MESSAGES_SENT,
    "total_unique_x_dms": TOTAL_UNIQUE_X_DMS,
    "total_x_responses": TOTAL_X_RESPONSES,
    "weekly_emails_sent": WEEKLY_EMAILS_SENT,
    "weekly_new_leads": WEEKLY_NEW_LEADS,
    "weekly_replies": WEEKLY_REPLIES,
    "weekly_li_requests_sent": WEEKLY_LI_REQUESTS_SENT,
    "weekly_li_messages_sent": WEEKLY_LI_MESSAGES_SENT,
    "weekly_unique_x_dms": WEEKLY_UNIQUE_X_DMS,
    "weekly_x_responses": WEEKLY_X_RESPONSES,
    "project_lead_weeks": PROJECT_LEAD_WEEKS,
    "semi_join_sequences": SEMI_JOIN_SEQUENCES,
    "distinct_leads": DISTINCT_LEADS,
    "x_weekly_series": X_WEEKLY_SERIES,
    "x_reach_by_account": X_REACH_BY_ACCOUNT,
    "x_reach_by_sequence": X_REACH_BY_SEQUENCE,
    "sequence_reply_funnel": SEQUENCE_REPLY_FUNNEL,
    "dm_failure_reasons": DM_FAILURE_REASONS,
    "activities_quarantine": ACTIVITIES_QUARANTINE,
    "activity_quality_report": ACTIVITY_QUALITY_REPORT,
    "activities_dedup": ACTIVITIES_DEDUP,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "email_step_funnel": EMAIL_STEP_FUNNEL,
    "new_lead_reply_cohorts": NEW_LEAD_REPLY_COHORTS,
    "sends_after_unsubscribe": SENDS_AFTER_UNSUBSCRIBE,
    "lead_contact_gaps": LEAD_CONTACT_GAPS,
    "reply_survival": REPLY_SURVIVAL,
    "email_identity_variants": EMAIL_IDENTITY_VARIANTS,
    "campaign_name_audit": CAMPAIGN_NAME_AUDIT,
    "stale_sequence_report": STALE_SEQUENCE_REPORT,
    "unknown_sequence_actions": UNKNOWN_SEQUENCE_ACTIONS,
    "daily_activity_counts": DAILY_ACTIVITY_COUNTS,
    "campaign_weekly_series": CAMPAIGN_WEEKLY_SERIES,
    "metrics_by_campaign_week": METRICS_BY_CAMPAIGN_WEEK,
    "week_mode_gap": WEEK_MODE_GAP,
    "daily_limit_usage": DAILY_LIMIT_USAGE,
    "campaign_name_history": CAMPAIGN_NAME_HISTORY,
    "new_lead_attribution": NEW_LEAD_ATTRIBUTION,
    "late_arrivals_by_week": LATE_ARRIVALS_BY_WEEK,
    "metric_restatement": METRIC_RESTATEMENT,
    "daily_report": DAILY_REPORT,
    "report_sink": DAILY_REPORT,
    "daily_report_literal": DAILY_REPORT_LITERAL,
    "weekly_report": WEEKLY_REPORT,
    "report_message": REPORT_MESSAGE,
    "scheduled_reports": SCHEDULED_REPORTS,
    "report_backfill": REPORT_BACKFILL,
    "nightly_report_runs": NIGHTLY_REPORT_RUNS,
    "scan_campaign_activities": SCAN_CAMPAIGN_ACTIVITIES,
    "scan_sequence_actions": SCAN_SEQUENCE_ACTIONS,
    "scan_sequences": SCAN_SEQUENCES,
    "actions_replica_merge": ACTIONS_REPLICA_MERGE,
    "sequences_replica_merge": SEQUENCES_REPLICA_MERGE,
    "first_send_upsert": FIRST_SEND_BY_LEAD,
}

# Results of the stream jobs once all rows have been read, which equal batch results.
STREAM_RESULTS: dict[str, str] = {
    "activities_stream_ingest": ACTIVITIES_STREAM_INGEST,
    "stream_activity_week_counts": STREAM_ACTIVITY_WEEK_COUNTS,
    "stream_weekly_counts_with_cutoff": STREAM_WEEKLY_COUNTS_WITH_CUTOFF,
    "stream_first_sends": FIRST_SEND_BY_LEAD,
    "stream_x_reach": X_WEEKLY_SERIES,
    "stream_daily_report": DAILY_REPORT,
    "stream_report_history": STREAM_REPORT_HISTORY,
}
