"""The account load: group-insurance account changes, delivered daily as
';'-separated files, loaded into the CRM's accounts table with the policy
looked up by policy number. Jobs here take ``(spark, data_dir)``, where
``data_dir`` holds the tables as ``<name>.parquet``."""
