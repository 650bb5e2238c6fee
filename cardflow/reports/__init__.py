"""Business reports: six standard reports, amount thresholds, trends, breakdowns and segments."""
