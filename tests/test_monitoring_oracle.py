"""Cleaning and monitoring jobs against their reference SQL, on two data folders.

The ``odd`` folder holds NULLs, repeated rows and repeated keys, so it
exercises the NULL-group and tie rules of every query.
"""

from __future__ import annotations

import pytest

from tests.oracle import compare
from txmonitor.operators import cleaning, monitoring as m
from txmonitor.plans import jobs

CASES = {
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "null_audit": (jobs.null_audit, cleaning.NULL_AUDIT_SQL),
    "sender_balance_audit": (jobs.sender_balance_audit, cleaning.SENDER_BALANCE_AUDIT_SQL),
    "receiver_balance_audit": (jobs.receiver_balance_audit, cleaning.RECEIVER_BALANCE_AUDIT_SQL),
    "duplicate_counts": (jobs.duplicate_counts, cleaning.DUPLICATE_COUNTS_SQL),
    "type_domain_audit": (jobs.type_domain_audit, cleaning.TYPE_DOMAIN_AUDIT_SQL),
    "load_profile": (jobs.load_profile, cleaning.LOAD_PROFILE_SQL),
    "large_transactions": (jobs.large_transactions, m.LARGE_TRANSACTIONS_SQL),
    "top_transactions": (jobs.top_transactions, m.TOP_TRANSACTIONS_SQL),
    "risky_type_counts": (jobs.risky_type_counts, m.RISKY_TYPE_COUNTS_SQL),
    "structuring": (jobs.structuring, m.STRUCTURING_SQL),
    "repeated_pairs": (jobs.repeated_pairs, m.REPEATED_PAIRS_SQL),
    "high_frequency_accounts": (jobs.high_frequency_accounts, m.HIGH_FREQUENCY_ACCOUNTS_SQL),
    "hourly_volume": (jobs.hourly_volume, m.HOURLY_VOLUME_SQL),
    "sender_mismatch": (jobs.sender_mismatch, m.SENDER_MISMATCH_SQL),
    "receiver_mismatch": (jobs.receiver_mismatch, m.RECEIVER_MISMATCH_SQL),
    "frequent_error_accounts": (jobs.frequent_error_accounts, m.FREQUENT_ERROR_ACCOUNTS_SQL),
    "fraud_by_type": (jobs.fraud_by_type, m.FRAUD_BY_TYPE_SQL),
    "fraud_rate_by_type": (jobs.fraud_rate_by_type, m.FRAUD_RATE_BY_TYPE_SQL),
    "fraud_by_amount_band": (jobs.fraud_by_amount_band, m.FRAUD_BY_AMOUNT_BAND_SQL),
    "top_flows": (jobs.top_flows, m.TOP_FLOWS_SQL),
    "circular_transactions": (jobs.circular_transactions, m.CIRCULAR_TRANSACTIONS_SQL),
    "basic_risk_score": (jobs.basic_risk_score, m.BASIC_RISK_SCORE_SQL),
    "flag_risk_score": (jobs.flag_risk_score, m.FLAG_RISK_SCORE_SQL),
    "daily_volume": (jobs.daily_volume, m.DAILY_VOLUME_SQL),
    "daily_fraud": (jobs.daily_fraud, m.DAILY_FRAUD_SQL),
    "peak_fraud_steps": (jobs.peak_fraud_steps, m.PEAK_FRAUD_STEPS_SQL),
    "account_average": (jobs.account_average, m.ACCOUNT_AVERAGE_SQL),
    "amount_spikes": (jobs.amount_spikes, m.AMOUNT_SPIKES_SQL),
    "low_activity_accounts": (jobs.low_activity_accounts, m.LOW_ACTIVITY_ACCOUNTS_SQL),
    "running_total": (jobs.running_total, m.RUNNING_TOTAL_SQL),
    "amount_rank": (jobs.amount_rank, m.AMOUNT_RANK_SQL),
    "previous_amount": (jobs.previous_amount, m.PREVIOUS_AMOUNT_SQL),
    "flag_vs_fraud": (jobs.flag_vs_fraud, m.FLAG_VS_FRAUD_SQL),
    "missed_fraud": (jobs.missed_fraud, m.MISSED_FRAUD_SQL),
    "top_fraud_accounts": (jobs.top_fraud_accounts, m.TOP_FRAUD_ACCOUNTS_SQL),
    "top_destinations": (jobs.top_destinations, m.TOP_DESTINATIONS_SQL),
    "suspicious_sender_summary": (jobs.suspicious_sender_summary, m.SUSPICIOUS_SENDER_SUMMARY_SQL),
    "transfer_cashout_chains": (jobs.transfer_cashout_chains, m.TRANSFER_CASHOUT_CHAINS_SQL),
    "mule_accounts": (jobs.mule_accounts, m.MULE_ACCOUNTS_SQL),
    "balance_continuity_breaks": (jobs.balance_continuity_breaks, m.BALANCE_CONTINUITY_BREAKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    ok, msg = compare(job(spark, data_dir), sql, data_dir)
    assert ok, f"{name} on {folder}: {msg}"
