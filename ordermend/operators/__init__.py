"""DataFrame -> DataFrame operators of the audit, cleanup, verification and report jobs."""
