"""DataFrame operators: decoding and event contracts, the sessions join,
metrics, usage breakdowns, dashboard reports and audits."""
