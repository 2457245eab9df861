"""Web visits, product funnels and campaign cohorts."""
