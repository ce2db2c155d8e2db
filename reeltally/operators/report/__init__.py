"""The daily report: twelve headline KPIs, the summary message and the chart series."""
