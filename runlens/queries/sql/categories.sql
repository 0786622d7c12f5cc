SELECT unnest(['timeout', 'schema_drift', 'logic_error', 'warehouse_too_small',
               'warehouse_overloaded', 'missing_object', 'permission_denied', 'cost_spike',
               'data_quality_failure', 'network_error']) AS category
