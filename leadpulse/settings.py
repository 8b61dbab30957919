"""Defaults of the outreach report.

These are the values the report has always used; every operator takes them as
parameters so another team can point the same code at its own campaigns,
accounts or zone.
"""

from __future__ import annotations

# Campaigns the report follows: names containing one of these substrings, case-sensitive.
CAMPAIGN_PATTERNS: tuple[str, ...] = ("Web3", "Web2")

# Zone of the wall-clock times in the campaign export; the lookback compares in UTC.
SOURCE_ZONE = "America/Los_Angeles"

# The seven-day lookback of the campaign metrics, in days before the report date.
LOOKBACK_DAYS = 7

# X accounts whose sequences the report tracks.
TRACKED_ACCOUNTS: tuple[int, ...] = (411, 522)

# Activity types behind the four campaign counts. The LinkedIn names are kept as the
# report has always mapped them: "requests" are linkedinSent, "messages" linkedinInviteDone.
EMAIL_SENT = "emailsSent"
EMAIL_REPLIED = "emailsReplied"
LI_REQUEST = "linkedinSent"
LI_MESSAGE = "linkedinInviteDone"

# Counted activity types by output column, in report order.
COUNTED_TYPES: dict[str, str] = {
    "emails_sent": EMAIL_SENT,
    "replies": EMAIL_REPLIED,
    "li_requests_sent": LI_REQUEST,
    "li_messages_sent": LI_MESSAGE,
}

# The eleven activity types the campaign tool documents, exact case.
DOCUMENTED_ACTIVITY_TYPES: tuple[str, ...] = (
    "emailsSent",
    "emailsOpened",
    "emailsClicked",
    "emailsReplied",
    "emailsBounced",
    "emailsUnsubscribed",
    "linkedinSent",
    "linkedinInviteDone",
    "linkedinVisitDone",
    "linkedinReplied",
    "linkedinInviteAccepted",
)

# Sequence engine values the X metrics test, exact case.
DM_ACTION = "SEND_TWITTER_DM"
DM_SUCCESS = "SUCCESS"
DM_FAILED = "FAILED"
REPLY_TRIGGER = "REPLIED"

# The nightly schedule: runs from midnight UTC on, and the minutes between them.
RUNS_A_NIGHT = 12
MINUTES_BETWEEN_RUNS = 5
