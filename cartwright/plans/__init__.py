"""The retail pipeline: staging, marts, reports, checks, audits, replays, the daily build and the job catalog."""
