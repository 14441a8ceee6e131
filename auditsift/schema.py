"""Schemas for audit records and the event table."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SESSION_CONTEXT_SCHEMA = StructType(
    [
        StructField(
            "attributes", StructType(_string_fields("mfaAuthenticated", "creationDate"))
        ),
        StructField(
            "sessionIssuer",
            StructType(
                _string_fields("type", "principalId", "arn", "accountId", "userName")
            ),
        ),
    ]
)

IDENTITY_SCHEMA = StructType(
    [
        *_string_fields(
            "type",
            "principalId",
            "arn",
            "accountId",
            "invokedBy",
            "accessKeyId",
            "userName",
        ),
        StructField("sessionContext", SESSION_CONTEXT_SCHEMA),
    ]
)

# The 24 top-level fields of a record. All leaf fields are strings; API-specific payloads stay JSON strings.
RECORD_SCHEMA = StructType(
    [
        *_string_fields("eventId", "eventVersion"),
        StructField("userIdentity", IDENTITY_SCHEMA),
        *_string_fields(
            "eventTime",
            "eventSource",
            "eventName",
            "awsRegion",
            "sourceIPAddress",
            "userAgent",
        ),
        *_string_fields(
            "errorCode",
            "errorMessage",
            "requestParameters",
            "responseElements",
            "additionalEventData",
        ),
        *_string_fields("requestId", "readOnly"),
        StructField(
            "resources",
            ArrayType(StructType(_string_fields("arn", "accountId", "type"))),
        ),
        *_string_fields(
            "eventType", "apiVersion", "recipientAccountId", "serviceEventDetails"
        ),
        *_string_fields("sharedEventID", "vpcEndpointId"),
        StructField(
            "tlsDetails",
            StructType(
                _string_fields("tlsVersion", "cipherSuite", "clientProvidedHostHeader")
            ),
        ),
    ]
)

# Metadata about a record's source file.
ORIGIN_SCHEMA = StructType(
    [
        *_string_fields("account", "region", "dt", "source_file"),
        StructField("delivered_at", TimestampType()),
    ]
)

EVENT_SCHEMA = StructType([*RECORD_SCHEMA, *ORIGIN_SCHEMA])

# A quarantined file or record.
REJECT_SCHEMA = StructType(
    [
        *ORIGIN_SCHEMA,
        StructField("record_index", IntegerType()),
        *_string_fields("reason", "content"),
    ]
)
