"""Sign-up cohorts: retention, predicted lifetime revenue, funnels and payback."""
