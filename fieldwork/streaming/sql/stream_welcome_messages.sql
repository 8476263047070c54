-- uses: welcome_messages
SELECT * FROM welcome_messages
