"""Default report parameters of the scheduled jobs.

The standard sales and account reports cover the first half of 2024; the voucher
campaign is evaluated in September 2024 against segments as of the end of August.
Every job function accepts these as keyword arguments to run other periods.
"""

REPORT_START = "2024-01-01"
REPORT_END = "2024-06-30"
CAMPAIGN_BASELINE_MONTH = "2024-08"
CAMPAIGN_MONTH = "2024-09"
# Days between the baseline and the current segmentation in the migration report.
MIGRATION_LOOKBACK_DAYS = 90
# Cost of goods as a share of revenue, and voucher rates of the campaign.
COGS_RATE = 0.4167
LOYAL_VOUCHER_RATE = 0.10
AT_RISK_VOUCHER_RATE = 0.20
