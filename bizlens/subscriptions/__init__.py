"""Subscriptions: plan journeys, churn, upgrades and payment schedules."""
