"""Declared schemas of the exported ledger tables.

Types are declared, never inferred: ids and money are 64-bit integers in minor units, timestamps in the
transaction export arrive as text and are parsed by :func:`ledgerscope.functions.time.parse_timestamp`.
"""

import re

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: str) -> StructType:
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "double": DoubleType(),
        "timestamp_ntz": TimestampNTZType(),
        "decimal(38,0)": DecimalType(38, 0),
    }
    fields = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# The 27 account columns kept by the account export, in export order.
ACCOUNT_SCHEMA = _struct(
    "id bigint, address string, account_type int, first_level bigint, last_level bigint, balance bigint, "
    "counter bigint, contracts_count bigint, token_balances_count bigint, token_transfers_count bigint, "
    "delegations_count bigint, transactions_count bigint, reveals_count bigint, delegate_id bigint, "
    "delegation_level bigint, staked boolean, kind int, creator_id bigint, activation_level bigint, "
    "frozen_deposit_limit bigint, frozen_deposit bigint, blocks_count bigint, proposals_count bigint, "
    "double_baking_count bigint, double_endorsing_count bigint, double_preendorsing_count bigint, "
    "nonce_revelations_count bigint"
)

# The 17 columns of the headerless transaction export, in position order; ts is still text here.
TRANSACTION_SCHEMA = _struct(
    "tx_id bigint, target_id bigint, amount bigint, entrypoint string, level bigint, ts string, "
    "sender_id bigint, counter bigint, baker_fee bigint, storage_fee bigint, allocation_fee bigint, "
    "gas_limit bigint, gas_used bigint, initiator_id bigint, nonce bigint, storage_id bigint, "
    "token_transfers bigint"
)

# The 18 stake and reward columns kept from the baker-cycle export.
BAKER_CYCLE_SCHEMA = _struct(
    "id bigint, cycle bigint, baker_id bigint, delegators_count bigint, delegated_balance bigint, "
    "staking_balance bigint, active_stake bigint, selected_stake bigint, blocks bigint, endorsements bigint, "
    "block_rewards bigint, endorsement_rewards bigint, block_fees bigint, double_baking_rewards bigint, "
    "double_endorsing_rewards bigint, double_preendorsing_rewards bigint, revelation_rewards bigint, "
    "expected_blocks double"
)

CYCLE_SCHEMA = _struct(
    "cycle bigint, first_level bigint, last_level bigint, snapshot_index bigint, snapshot_level bigint, "
    "entropy_hash string, total_bakers bigint, total_delegators bigint, total_staking bigint"
)

OPERATION_FEED_SCHEMA = _struct(
    "op_id bigint, op_type string, level bigint, ts timestamp_ntz, sender_address string, "
    "target_address string, amount bigint, status string, received_at timestamp_ntz"
)

HEAD_FEED_SCHEMA = _struct(
    "level bigint, block_hash string, ts timestamp_ntz, received_at timestamp_ntz, protocol string"
)

PEER_TRANSFER_SCHEMA = _struct(
    "tx_hash string, block_number bigint, ts timestamp_ntz, from_id bigint, to_id bigint, "
    "value_wei decimal(38,0), fee_wei decimal(38,0), status int"
)

# The table of live balances: ``part`` is its folder key.
BALANCE_SCHEMA = _struct(
    "address string, debit decimal(38,0), credit decimal(38,0), last_level bigint, part int"
)

SCHEMAS = {
    "account_export": ACCOUNT_SCHEMA,
    "transaction_ops": TRANSACTION_SCHEMA,
    "baker_cycle_export": BAKER_CYCLE_SCHEMA,
    "cycle_export": CYCLE_SCHEMA,
    "operation_feed": OPERATION_FEED_SCHEMA,
    "head_feed": HEAD_FEED_SCHEMA,
    "peer_transfers": PEER_TRANSFER_SCHEMA,
}

ACCOUNT_COLUMNS = ACCOUNT_SCHEMA.fieldNames()
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()
BAKER_CYCLE_COLUMNS = BAKER_CYCLE_SCHEMA.fieldNames()
