"""Call volume spike detection, tuning, triage and explanation."""
