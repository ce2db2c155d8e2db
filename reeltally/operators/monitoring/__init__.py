"""Data quality monitoring for reported metrics: late-arriving rows, dirty data and anomalies."""
