SELECT user_id, item AS tag, n, rank FROM favorites_report WHERE report = 'tags'
