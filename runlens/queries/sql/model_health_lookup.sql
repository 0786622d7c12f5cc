-- uses: model_health
FROM model_health WHERE dbt_model_name = 'fct_stall_takings'
