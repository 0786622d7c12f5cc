-- uses: runs
SELECT *,
       lower(error_message).regexp_replace('''[^'']*''', '?', 'g')
           .regexp_replace('[0-9]+', '#', 'g').regexp_replace('[\t\n\v\f\r ]+', ' ', 'g').trim(' ')
           AS signature
FROM runs WHERE is_failure AND signature <> ''
