SELECT nivel_actividad, churned, count(*) AS users FROM {{explore_prepare_dataset}} GROUP BY ALL
